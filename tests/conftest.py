from tests.support.fixtures import (
    data_dir,
    data_root,
    empty_dir,
    odd_dir,
    spark,
    strained,
    tables,
    unbroadcast,
    written_plans,
)

__all__ = [
    "data_dir",
    "data_root",
    "empty_dir",
    "odd_dir",
    "spark",
    "strained",
    "tables",
    "unbroadcast",
    "written_plans",
]
