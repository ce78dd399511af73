"""Repairs of conversations against a plain search that keeps every state's edits."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np

from tidemark.llm import structure
from tidemark.llm.structure import COSTS, LETTERS, NEXT, audit, find_faults, repaired, summaries, text_hashes


def plain_repair(turns):
    """The least (cost, edits) over all repairs, from a table of all turns and states."""
    best = {0: (0, "")}

    def inserted(best):
        for _ in range(3):
            for state, (cost, edits) in list(best.items()):
                way = (cost + COSTS["I"], edits + "I")
                best[NEXT[state]] = min(best.get(NEXT[state], way), way)
        return best

    for turn in turns:
        role, fault = divmod(LETTERS.index(turn), 4)
        after = {}
        for state, (cost, edits) in inserted(best).items():
            ways = [("D", state, 4)]
            if fault in (0, 3):
                ways += [("R", NEXT[state], 3 + fault)]
                ways += [("K", role, fault)] if (state, role) in ((0, 1), (0, 2), (1, 2), (2, 3), (3, 2)) else []
            for edit, end, more in ways:
                way = (cost + more, edits + edit)
                after[end] = min(after.get(end, way), way)
        best = after
    best = inserted(best)
    return min(best[s] for s in (0, 3) if s in best)


def test_every_short_conversation():
    for n in range(4):
        for turns in itertools.product(LETTERS, repeat=n):
            assert (structure.measure("".join(turns))[4:]) == plain_repair(turns), turns


def test_long_conversations():
    rng = np.random.default_rng(11)
    for n in (10, 37, 200, 1001):
        for letters in (LETTERS, "EIM", "BCFG", "EEEEEA", "IMP"):
            turns = "".join(rng.choice(list(letters), n))
            assert structure.measure(turns)[4:] == plain_repair(turns)
    assert len(audit("IM" * 20_000)) == 40_000


def rows():
    # Made-up turns with missing numbers, repeats, odd roles and cut-off sentences.
    rng = np.random.default_rng(4)
    roles, texts = ["user", "assistant", "system", "tool", None, "", "user", "assistant"], ["Hi.", "Yes!  \n", "and then", " \t", "", None, "Why?", "é…", "Yes!", "No. "]
    return [(int(c), None if rng.random() < 0.05 else int(rng.integers(-2, 12)), roles[rng.integers(8)], texts[rng.integers(10)]) for c in rng.integers(0, 60, 500)]


def plain_conversation(own):
    own = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in own))
    letters, seen, kept = "", set(), []
    for _, _, role, text in own:
        words = re.findall("[^\x20\x09-\x0d]", text)
        fault = 1 if not words else 2 if (role, text) in seen else 3 if words[-1] not in ".!?" else 0
        seen.add((role, text))
        letters += LETTERS[4 * (max("-sua".find(role[:1]), 0) if role else 0) + fault]
    cost, edits = plain_repair(letters)
    place, state = 0, 0
    for edit in edits:
        role, text = own[place][2:] if edit != "I" else ("", "")
        place += edit != "I"
        if edit != "D":
            state = "-sua".index(role[0]) if edit == "K" else NEXT[state]
            kept.append(f"{role if edit == 'K' else {2: 'user', 3: 'assistant'}[state]}:{text}")
    turns = [t for known, t, _, _ in own if known]
    initials = "".join(r[:1] if r[:1] in "sua" and r else "-" for _, _, r, _ in own)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    faults = [LETTERS.index(x) % 4 for x in letters]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, faults.count(1), faults.count(2), faults.count(3), illegal, cost, edits), "\n".join(kept)


def test_tables_of_conversations(spark):
    data = rows()
    data += data[:9]
    frame = spark.createDataFrame([(*r, 1) for r in data], "conv_id long, turn long, role string, text string, place int").repartition(5)
    turns = find_faults(frame)
    found = {r.conversation: tuple(r)[1:] for r in summaries(turns).collect()}
    fixed = repaired(turns)
    hashes = {r.conversation: r.sha256 for r in text_hashes(fixed).collect()}
    for conversation in {r[0] for r in data}:
        summary, text = plain_conversation([r[1:] for r in data if r[0] == conversation])
        assert found[conversation] == summary
        assert hashes.get(conversation, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()
    assert all(re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in sorted(group, key=lambda r: r.position))) for _, group in itertools.groupby(sorted(fixed.collect()), key=lambda r: r.conversation))


def test_letters_of_one_conversation_come_in_blocks(spark):
    data = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 300)]
    turns = find_faults(spark.createDataFrame(data, "conv_id long, turn long, role string, text string"))
    assert structure._gathered(turns, block=7).collect() == [(1, "".join("IM"[1 - i % 2] for i in range(1, 300)))]


def test_no_rows_and_rows_without_conversation(spark):
    empty = find_faults(spark.createDataFrame([(None, 1, "user", "Hi.")], "conv_id long, turn long, role string, text string"))
    assert summaries(empty).count() == repaired(empty).count() == text_hashes(repaired(empty)).count() == 0
