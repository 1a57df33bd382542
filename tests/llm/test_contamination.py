import random

from hypothesis import given
from hypothesis import strategies as st

from saltmarsh.llm.contamination import contaminated, nearest, pieces, plain, without_contaminated


def smallest_distance(item, text):
    """Edit distance of ``item`` to the closest stretch of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
    return min(row)


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=60))
def test_nearest_matches_the_full_table(item, text):
    assert nearest(item, text)[0] == smallest_distance(item, text)


@given(st.text("abcd", min_size=8, max_size=60), st.integers(0, 7))
def test_pieces_cover_the_item(item, budget):
    cut = pieces(item, budget)
    assert len(cut) == budget + 1 and "".join(p for _, p in cut) == item
    assert all(item[a : a + len(p)] == p and p for a, p in cut)


def invented(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n))


def test_edited_items_are_found_and_others_are_not(spark):
    """Made-up items, planted in made-up texts with a growing number of edits."""
    draw = random.Random(4)
    items = [(i, invented(draw, 25)) for i in range(12)]
    docs = []
    for i in range(60):
        item = list(items[i % 12][1])
        for _ in range(i // 4):
            place = draw.randrange(len(item))
            item[place] = draw.choice(["", "x", item[place] + "y"])
        docs.append((i, invented(draw, 30) + "\n" + "".join(item).upper().replace(" ", "  ") + " " + invented(draw, 5), i))
    got = {
        (r.doc_id, r.item_id): r.distance
        for r in contaminated(spark.createDataFrame(docs, "doc_id long, text string, item_id int"),
                              spark.createDataFrame(items, "item_id long, text string"), block_chars=400).collect()
    }
    expected = {}
    for d, text, _ in docs:
        for i, item in items:
            distance = smallest_distance(item, plain(text))
            if distance <= int(0.05 * len(item)):
                expected[d, i] = distance
    assert 0 in expected.values() and len(set(expected.values())) > 3 and len(expected) < 60
    assert got == expected


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "k"), (2, "", "k"), (3, "it says the quick brown fox twice", None), (3, "it says the quick brown fox twice", None),
         (None, "THE quick\nbrown fox", "k"), (4, "z " * 50_000 + "the quick brown fox", "k"), (5, "clean", "k")],
        "doc_id long, text string, found string",
    )
    items = spark.createDataFrame([(1, None), (2, " "), (3, "The quick brown fox"), (3, "The quick brown fox"), (None, "the quick brown fox")], "item_id long, text string")
    got = contaminated(docs, items)
    assert sorted((str(r.doc_id), str(r.item_id), r.distance) for r in got.collect()) == sorted(
        (d, i, 0) for d in ("3", "3", "None", "4") for i in ("3", "None"))
    left = without_contaminated(docs, items)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 2, 5]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert contaminated(docs.limit(0), items).count() == 0
    assert contaminated(docs, items.limit(0)).count() == 0
    assert without_contaminated(docs, items.limit(0)).count() == 1
