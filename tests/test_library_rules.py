"""Source-level guards on how the library uses Spark."""

import pathlib

import encore

ROOT = pathlib.Path(encore.__file__).parent
# Text preparation is a subpackage of its own, which works on Arrow batches.
SOURCES = {p: p.read_text() for p in ROOT.rglob("*.py") if "llm" not in p.parts}


def test_no_python_udfs_or_local_checkpoints():
    banned = ("F.udf", "@udf", "pandas_udf", "localCheckpoint", ".rdd.", "mapPartitions")
    for path, text in SOURCES.items():
        for word in banned:
            assert word not in text, f"{word} in {path}"


#: Rows that may come to the driver, by module: how many places, and why they are few.
DRIVER_READS = {
    "operators/quality.py": 1,   # the first failed check
    "plans/loads.py": 2,         # a one-row aggregate; the dates that a reload empties
    "plans/star.py": 1,          # the dates of the arriving daily files
    "plans/store.py": 1,         # one row for each failed check
    "sinks/parquet.py": 1,       # one row of quantiles
    "sinks/store.py": 2,         # the folders in use; a one-row aggregate
    "streaming/loads.py": 2,     # the user folders and the months that a batch touches
}


def test_driver_reads_are_few_and_known():
    reads = {str(path.relative_to(ROOT)): text.count(".collect()") + text.count(".first()") for path, text in SOURCES.items()}
    assert {path: n for path, n in reads.items() if n} == DRIVER_READS
