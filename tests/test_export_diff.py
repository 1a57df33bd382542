import random

from saltmarsh.operators import export_diff

SCHEMA = "k long, a string, b int"


def plain(old, new):
    """Compare every row."""
    out = []
    for k in old.keys() | new.keys():
        if k not in old or k not in new:
            out.append((k, "added" if k in new else "removed", None))
        elif old[k] != new[k]:
            out.append((k, "changed", ",".join(c for c, x, y in zip("ab", old[k], new[k]) if x != y)))
    return sorted(out)


def test_differences_equal_a_full_comparison(spark, tmp_path):
    draw = random.Random(6)
    # Made-up tables over several large ranges; most keys don't change.
    old = {k: (draw.choice([None, "x", "y "]), draw.choice([None, 1])) for k in draw.sample(range(-100_000, 200_000), 3000)}
    new = dict(old)
    for k in draw.sample(sorted(old), 40):
        new.pop(k) if draw.random() < 0.3 else new.update({k: (draw.choice([None, "x", "y", "y "]), draw.choice([None, 1]))})
    new |= {500_000: ("x", None), 500_001: (None, None)}
    paths = [str(tmp_path / name) for name in ("old", "new")]
    for path, table in zip(paths, (old, new)):
        rows = [(k, *v) for k, v in table.items()]
        export_diff.store_export(spark.createDataFrame(rows + rows[:5], SCHEMA), "k", path)
    got = sorted(map(tuple, export_diff.export_differences(spark, *paths, "k").collect()))
    assert got == plain(old, new) and len(got) > 10
    swapped = sorted(map(tuple, export_diff.export_differences(spark, *paths[::-1], "k").collect()))
    assert swapped == plain(new, old)
    # Only ranges with a difference are compared row by row.
    ranges = {r.small for r in export_diff.differing_ranges(spark, *paths).collect()}
    assert ranges == {k // export_diff.SMALL for k, *_ in got}
    assert export_diff.export_differences(spark, paths[0], paths[0], "k").count() == 0


def test_a_value_that_changes_its_column_is_seen(spark, tmp_path):
    for name, row in (("old", (1, "x", None)), ("new", (1, None, "x"))):
        export_diff.store_export(spark.createDataFrame([row], "k long, a string, b string"), "k", str(tmp_path / name))
    found = export_diff.export_differences(spark, str(tmp_path / "old"), str(tmp_path / "new"), "k")
    assert [tuple(r) for r in found.collect()] == [(1, "changed", "a,b")]
