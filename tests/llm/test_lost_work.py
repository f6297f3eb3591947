"""Tests that simulated executor loss (failed tasks, lost shuffle output) does not change results.

The shared test session never retries tasks, so these tests run in a separate process.
"""

import multiprocessing
import os
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ProcessPoolExecutor
from contextlib import suppress
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from forecourt.llm import queries
from forecourt.session import session_builder


def is_first_attempt(marker: Path) -> bool:
    with suppress(FileExistsError):
        marker.touch(exist_ok=False)
        return True
    return False


def fail_first_attempt(func: Callable, local_dir: Path, marker: Path) -> Callable:
    """Fail each task's first attempt after ``func`` runs. One failure also drops shuffle output."""

    def wrapper(batches: Iterator) -> Iterator:
        yield from func(batches)
        task = TaskContext.get()
        if task.attemptNumber():
            return
        if not is_first_attempt(
            marker.with_suffix(f".{task.stageId()}.{task.partitionId()}.died")
        ):
            # Attempt numbers only reset when a stage is resubmitted after a fetch failure.
            marker.with_suffix(".recomputed").touch()
            return
        if is_first_attempt(marker.with_suffix(".died")):
            for index_file in local_dir.glob("blockmgr-*/*/shuffle_*.index"):
                index_file.unlink(missing_ok=True)
        raise ConnectionError("a loss made up for the test")

    return wrapper


def undisturbed_and_disturbed(
    query: Callable, data_dir: str, home: Path, marks: Path
) -> list:
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # This variable overrides spark.local.dir, so an inherited value would hide the shuffle files.
    os.environ["SPARK_LOCAL_DIRS"] = str(home / "blocks")
    conf = {
        "spark.checkpoint.dir": str(home / "shared"),
        "spark.sql.warehouse.dir": str(home / "catalog"),
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    spark = (
        session_builder("lost-work").master("local[2,4]").config(map=conf).getOrCreate()
    )
    original_map = DataFrame.mapInArrow
    call_ids = count()

    def map_with_failures(df: DataFrame, func: Callable, schema: object) -> DataFrame:
        return original_map(
            df,
            fail_first_attempt(func, home / "blocks", marks / str(next(call_ids))),
            schema,
        )

    results = []
    for map_in_arrow in (original_map, map_with_failures):
        with patch.object(DataFrame, "mapInArrow", map_in_arrow):
            results.append(sorted(map(repr, query(spark, data_dir).collect())))
    return results


@pytest.fixture(scope="module")
def run_twice(tmp_path_factory, data_root, tokenizer_dir) -> Iterator[Callable]:
    paths = str(data_root / "sf0.001"), tmp_path_factory.mktemp("lost-work")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:

        def run(query: Callable, marks: Path) -> list:
            return pool.submit(undisturbed_and_disturbed, query, *paths, marks).result()

        yield run


@pytest.mark.parametrize(
    "query", [queries.stored_tokens, queries.nearest_neighbours, corpus_pipeline.run]
)
def test_recomputes_same_result_after_executor_loss(run_twice, tmp_path, query):
    baseline, recovered = run_twice(query, tmp_path)
    assert {marker.suffix for marker in tmp_path.iterdir()} == {".died", ".recomputed"}
    assert baseline and recovered == baseline
