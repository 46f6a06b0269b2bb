from tests.support.fixtures import (
    awkward_dir,
    data_dir,
    empty_dir,
    hostile_session,
    medium_dir,
    spark,
    with_unpacked,
)

__all__ = [
    "awkward_dir",
    "data_dir",
    "empty_dir",
    "hostile_session",
    "medium_dir",
    "spark",
    "with_unpacked",
]
