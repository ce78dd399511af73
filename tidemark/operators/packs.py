"""Pack files: positional CSV deliveries of two kinds, intent and predictive leads.

A pack file's kind is its name suffix (case counts). Its lines are CSV
records whose columns are named by position; the header text is never
consulted. Every line of a file falls into one class, first match wins:

``blank``      empty once a trailing carriage return is removed
``header``     first field equals the pack's first header name
``null_key``   first field is empty (NULL)
``bad_width``  field count differs from the pack's
``loaded``     everything else: one output row, values kept as text

Lines come as rows ``file_name, line_no, line``; parsing is built-in
expressions, so files of any size split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.checksums import checksum_slices
from tidemark.functions.csv_text import parse_fields, strip_trailing_cr


@dataclass(frozen=True)
class PackSpec:
    """What a pack file looks like and how its columns are named."""

    name: str
    suffix: str
    headers: tuple[str, ...]
    columns: tuple[str, ...]

    @property
    def width(self) -> int:
        return len(self.headers)

    @property
    def header_key(self) -> str:
        return self.headers[0]


# Header names of an intent pack file, in file order, and the staging
# name of each.
INTENT = PackSpec(
    name="intent",
    suffix="intent.csv",
    headers=(
        "CRM Account ID",
        "CRM Account Name",
        "CRM Account Country",
        "CRM Account Domain",
        "Keyword Researched",
        "Keyword Category",
        "Total",
        "Date Researched",
        "Vendor MID",
        "Vendor Account Name",
        "Vendor Account Country",
        "Vendor Account Domain",
    ),
    columns=(
        "crm_account_id",
        "crm_account_name",
        "crm_account_country",
        "crm_account_domain",
        "keyword_researched",
        "keyword_category",
        "total",
        "date_researched",
        "vendor_mid",
        "vendor_account_name",
        "vendor_account_country",
        "vendor_account_domain",
    ),
)

# Header names of a predictive-leads pack file, in file order, and the
# staging name of each.
LEADS = PackSpec(
    name="predictiveleads",
    suffix="predictiveleads.csv",
    headers=(
        "CRM Lead ID",
        "CRM Account Name",
        "CRM Account Country",
        "CRM Account Domain",
        "Product Category",
        "Buying Stage",
        "Intent Score",
        "Profile Fit",
        "Profile Fit Score",
        "Contact Intent Grade",
        "Contact Intent Score",
        "Contact Profile Fit",
        "Contact Profile Fit Score",
        "Date",
        "Vendor MID",
        "Vendor Account Name",
        "Vendor Account Country",
        "Vendor Account Domain",
    ),
    columns=(
        "crm_lead_id",
        "crm_account_name",
        "crm_account_country",
        "crm_account_domain",
        "product_category",
        "buying_stage",
        "intent_score",
        "profile_fit",
        "profile_fit_score",
        "contact_intent_grade",
        "contact_intent_score",
        "contact_profile_fit",
        "contact_profile_fit_score",
        "date",
        "vendor_mid",
        "vendor_account_name",
        "vendor_account_country",
        "vendor_account_domain",
    ),
)

PACKS = (INTENT, LEADS)

LINE_CLASSES = ("blank", "header", "null_key", "bad_width", "loaded")


def is_pack_file(file_name: Column, spec: PackSpec) -> Column:
    """Exact, case-sensitive suffix test on a base name."""
    return file_name.endswith(spec.suffix)


def pack_files(listing: DataFrame, spec: PackSpec) -> DataFrame:
    """Listed files of one pack kind."""
    return listing.filter(is_pack_file(F.col("file_name"), spec))


def with_pack(listing: DataFrame, specs: Sequence[PackSpec] = PACKS) -> DataFrame:
    """Listed files of any pack kind, with ``pack``, ``width`` and ``header_key``."""
    pack = width = key = None
    for spec in specs:
        test = is_pack_file(F.col("file_name"), spec)
        pack = (F.when(test, spec.name) if pack is None else pack.when(test, spec.name))
        width = (F.when(test, spec.width) if width is None else width.when(test, spec.width))
        key = (F.when(test, spec.header_key) if key is None else key.when(test, spec.header_key))
    return listing.withColumns({"pack": pack, "width": width, "header_key": key}).filter(F.col("pack").isNotNull())


def classify_lines(lines: DataFrame, width: Column | int, header_key: Column | str) -> DataFrame:
    """Add ``fields``, ``field_count`` and ``line_class`` to each line row.

    The parse result leaves through a one-row generator (``inline``):
    filters on the line class cannot be pushed beneath a generator, so the
    optimizer never copies the split into several predicates and every
    line is split exactly once.
    """
    width_col = F.lit(width) if isinstance(width, int) else width
    key_col = F.lit(header_key) if isinstance(header_key, str) else header_key
    text = strip_trailing_cr(F.col("line"))

    def describe(fields: Column) -> Column:
        first = fields[0]
        line_class = (
            F.when(text == "", "blank")
            .when(first == key_col, "header")
            .when(first.isNull(), "null_key")
            .when(F.size(fields) != width_col, "bad_width")
            .otherwise("loaded")
        )
        return F.struct(fields.alias("fields"), F.size(fields).alias("field_count"), line_class.alias("line_class"))

    parsed = F.transform(F.array(parse_fields(text)), describe)
    return lines.select("*", F.inline(parsed))


def positional_rows(classified: DataFrame, spec: PackSpec, names: Sequence[str] | None = None, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """Loaded lines as rows, fields named by position (the header is ignored)."""
    names = list(names or spec.headers)
    fields = [F.col("fields")[i].alias(n) for i, n in enumerate(names)]
    return classified.filter(F.col("line_class") == "loaded").select(*fields, *keep)


def pack_lines(listing: DataFrame, lines: DataFrame, spec: PackSpec) -> DataFrame:
    """Lines of every listed file of one pack, classified, with file metadata."""
    files = pack_files(listing, spec).select("file_name", "modified_at")
    return classify_lines(lines.join(files, "file_name", "inner"), spec.width, spec.header_key)


def pack_rows(listing: DataFrame, lines: DataFrame, spec: PackSpec, with_position: bool = False) -> DataFrame:
    """Output rows of every listed file of a pack, named by staging column.

    Repeated lines and re-delivered copies all stay; values are text as
    delivered. ``file_name`` is kept; ``with_position`` also keeps
    ``line_no`` and the file's ``modified_at``.
    """
    keep = ["file_name"] + (["line_no", "modified_at"] if with_position else [])
    return positional_rows(pack_lines(listing, lines, spec), spec, spec.columns, keep)


def bad_width_lines(listing: DataFrame, lines: DataFrame, specs: Sequence[PackSpec] = PACKS) -> DataFrame:
    """Quarantine rows: lines of pack files whose field count does not fit."""
    files = with_pack(listing, specs).select("file_name", "pack", "width", "header_key")
    classified = classify_lines(lines.join(files, "file_name", "inner"), F.col("width"), F.col("header_key"))
    return classified.filter(F.col("line_class") == "bad_width").select(
        "file_name", "line_no", "pack", F.col("field_count").cast("int").alias("field_count"), "line"
    )


def line_audit(listing: DataFrame, lines: DataFrame, ledger: DataFrame, specs: Sequence[PackSpec] = PACKS) -> DataFrame:
    """Per pack file: how many lines fall in each class, and whether it was loaded.

    Files without lines (zero bytes) get zero counts. ``already_loaded``
    tests the ledger by exact name.
    """
    files = with_pack(listing, specs).select("file_name", "pack", "width", "header_key")
    joined = lines.join(files.select("file_name", "width", "header_key"), "file_name", "inner")
    classified = classify_lines(joined, F.col("width"), F.col("header_key"))
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("line_class") == c).alias(f"{c}_lines") for c in LINE_CLASSES],
    )
    loaded_names = ledger.select("file_name").distinct().withColumn("already_loaded", F.lit(True))
    out = files.join(counts, "file_name", "left").join(loaded_names, "file_name", "left")
    count_cols = ["lines"] + [f"{c}_lines" for c in LINE_CLASSES]
    return out.select(
        "file_name",
        "pack",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in count_cols],
        F.coalesce(F.col("already_loaded"), F.lit(False)).alias("already_loaded"),
    )


def new_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files whose exact name the ledger does not hold (case and spaces count)."""
    return files.join(ledger.select("file_name"), "file_name", "left_anti")


def content_digests(lines: DataFrame) -> DataFrame:
    """Per file: line count and a digest of its lines in line order.

    Each line is hashed together with its number, and the hashes' slices
    are summed. Equal digests mean equal line sequences (collisions
    aside), computed without gathering any file into one task.
    """
    hashed = lines.select(
        "file_name",
        F.sha2(F.concat_ws("\u0000", F.col("line_no").cast("string"), F.col("line")), 256).alias("_h"),
    )
    slices = checksum_slices(F.col("_h"))
    agg = hashed.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), *[F.sum(s).alias(f"_s{i}") for i, s in enumerate(slices)])
    digest = F.sha2(F.concat_ws("|", F.col("lines").cast("string"), *[F.col(f"_s{i}").cast("string") for i in range(len(slices))]), 256)
    return agg.select("file_name", F.col("lines").cast("bigint").alias("lines"), digest.alias("digest"))


def redelivered(lines: DataFrame) -> DataFrame:
    """Files whose content equals that of a file with a smaller name.

    ``original`` is the smallest name (binary order) with the same content.
    """
    digests = content_digests(lines)
    firsts = digests.groupBy("digest", "lines").agg(F.min("file_name").alias("original"))
    return (
        digests.join(firsts, ["digest", "lines"], "inner")
        .filter(F.col("file_name") != F.col("original"))
        .select("file_name", "original", "lines")
    )
