"""Snapshots of invented conversations collapse to the longest ones."""

from __future__ import annotations

import random

from tidemark.llm.chat import longest_conversations, render


def test_longest_match_brute_force(spark):
    rng = random.Random(5)
    logs = {}
    for conversation in range(60):
        turns = [("user" if i % 2 == 0 else "assistant", rng.choice(["hi", "yes", "no", "", None])) for i in range(rng.randint(1, 5))]
        logs[conversation] = turns
    rows = [(c, 10 + 3 * i, role, text, "extra") for c, turns in logs.items() for i, (role, text) in enumerate(turns)]
    rows += rows[:20] + [(None, 0, "user", "hi", "extra")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string")
    wanted = {c for c, t in logs.items() if not any(o[: len(t)] == t and (len(o) > len(t) or d < c) for d, o in logs.items() if d != c)}
    for block in (1024, 5):
        kept = longest_conversations(frame, block)
        found = {}
        for r in kept.collect():
            found.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
        assert {c: [t[1:] for t in sorted(turns, key=lambda t: t[0])] for c, turns in found.items()} == {c: logs[c] for c in wanted}


def test_rendering_in_parts_keeps_the_text(spark):
    rows = [(1, i, "user" if i % 2 else None, f"turn {i}" if i % 3 else None) for i in range(50)]
    kept = longest_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    whole = render(kept).collect()
    assert [(r.conv_id, r.part, r.n_turns) for r in whole] == [(1, 0, 50)]
    assert whole[0].text == "".join(f"<|{role or 'unknown'}|>\n{text or ''}\n" for _, _, role, text in rows)
    parts = sorted(render(kept, block=7, part_chars=100).collect(), key=lambda r: r.part)
    assert len(parts) > 5
    assert "".join(r.text for r in parts) == whole[0].text


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert render(longest_conversations(empty)).count() == 0
