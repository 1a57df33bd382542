"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltmarsh.llm.common import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _with_smallest(sides: DataFrame) -> DataFrame:
    """Each ``a, b`` row with ``low``, the smallest of ``a`` and its neighbours ``b``."""
    low = sides.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return sides.join(low, "a")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def stars(labels: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect what ``labels`` found connected: each node with its component.

    With these in place of the links behind ``labels``, new links take few further rounds.
    """
    return labels.filter("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the undirected links ``a, b`` with the smallest node it reaches.

    Returns ``node, component``; nodes without links, self-links and NULLs give no row. Every
    round links each node's larger neighbours, then its smaller ones, to the smallest of them,
    until only stars around the smallest nodes are left. That takes about as many rounds as the
    logarithm of the longest path; each leaves at most as many links as there were. Neighbours
    are never gathered in a list, so a node may have any number of them.
    """
    current = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    last, state = None, _state(current)
    while state != last:
        large = _with_smallest(_both_ways(current)).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _with_smallest(large)
        moved = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            small.select("a", F.col("low").alias("b"))
        )
        current = saved(moved.filter("a != b").distinct(), "links")
        last, state = state, _state(current)
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
