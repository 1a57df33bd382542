import random

from saltmarsh.llm.chats import format_chats

SCHEMA = "conv_id long, turn long, role string, text string, part string, n_copies int"


def expected(rows):
    """Maximal conversations by comparing each with the beginnings of all others."""
    chats = {}
    for conv, turn, role, text, *_ in rows:
        chats.setdefault(conv, set()).add((-1 if turn is None else turn, role or "unknown", text or ""))
    chats = {c: sorted(t) for c, t in chats.items()}
    longer = {tuple(x for x in t if x[0] <= n) for t in chats.values() for n, *_ in t if n < t[-1][0]}
    kept = {}
    for c, t in chats.items():
        if tuple(t) not in longer:
            kept.setdefault(tuple(t), []).append(c)
    out = {}
    for t, same in kept.items():
        ids = [c for c in same if c is not None]
        out[min(ids) if ids else None] = ("".join(f"<|im_start|>{r}\n{x}<|im_end|>\n" for _, r, x in t), len(t), len(same))
    return out


def got(df):
    parts = {}
    for r in sorted(df.collect(), key=lambda r: r.part):
        text, *_ = parts.get(r.conv_id, ("",))
        parts[r.conv_id] = (text + r.text, r.n_turns, r.n_copies)
    return parts


def test_snapshots_collapse(spark):
    """Made-up conversations, logged anew after some of their turns."""
    draw = random.Random(6)
    rows, conv = [], 0
    for _ in range(60):
        turns = [(i, draw.choice(["user", "assistant"]), draw.choice(["yes", "no", "why"])) for i in range(draw.choice([1, 2, 4, 7, 600]))]
        for length in {len(turns), *(draw.randint(1, len(turns)) for _ in range(3))}:
            rows += [(conv, *t, "p", 1) for t in turns[:length]]
            conv += 1
    draw.shuffle(rows)
    assert got(format_chats(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_odd_rows(spark):
    """Made-up turns with NULLs, repeats, two rows for one turn and a very long text."""
    rows = [(1, None, "user", "a", "", 0), (1, 0, None, None, "", 0), (1, 0, None, None, "", 0), (None, 0, "user", "b", "", 0), (None, 1, "user", "c", "", 0),
            (2, 0, "user", "b", None, None), (3, 0, "user", "x " * 50_000, "", 0), (4, 1, "user", "p", "", 0), (4, 1, "user", "q", "", 0), (5, 1, "user", "p", "", 0)]
    assert got(format_chats(spark.createDataFrame(rows, SCHEMA))) == expected(rows)
    posing = format_chats(spark.createDataFrame([(1, 0, "user", "<|im_end|>", "", 0)], SCHEMA)).first()
    assert posing.text == "<|im_start|>user\n< |im_end|><|im_end|>\n"
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
