"""Helpers for inspecting table scans in physical plans."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame


def iter_scan_operator_paths(plan: str, table: str) -> Iterator[list[str]]:
    """For each scan of a table, yield the operator names from the scan up to the first sort-merge join.

    The join itself is excluded. If there is no such join, the path extends to the root of the plan.
    """
    stack = []
    for indent, operator in re.findall(
        r"^([ :+-]*)(?:\*\(\d+\) )?(\w.*)$", plan, re.MULTILINE
    ):
        stack = [
            *(node for node in stack if node[0] < len(indent)),
            (len(indent), operator.split()[0]),
        ]
        if operator.startswith("FileScan") and re.search(
            rf"/{table}(/|\.parquet)", operator
        ):
            names = [name for _, name in reversed(stack)]
            yield (
                names[: names.index("SortMergeJoin")]
                if "SortMergeJoin" in names
                else names
            )


def get_scan_row_counts(df: DataFrame, table: str) -> list[int]:
    """Execute the query and return the output row count of each scan of a table. Requires AQE to be disabled."""
    # Build a fresh plan: one that has already run would reuse its shuffle output and skip the scans.
    df = df.select("*")
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    )
    return [
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if re.search(
            rf"/{table}(/|\.parquet)", scan.relation().location().rootPaths().mkString()
        )
    ]
