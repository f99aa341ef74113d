"""Entry point for running a single job or a pipeline for a run date."""

import logging
import time
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from offerscore.errors import UnknownJobError
from offerscore.plans import jobs, promotion, upkeep
from offerscore.plans.day import ScoringDay, Settings, StoredDay
from offerscore.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Job(NamedTuple):
    """A job's function and the date-partitioned output tables used to check its completion."""

    work: Callable[[ScoringDay], object]
    outputs: Sequence[str] = ()


JOBS = {
    "ingest_catalog": Job(jobs.ingest_catalog, ["snapshots"]),
    "build_facts": Job(
        jobs.build_facts, ["old_content_tags", "new_content_tags", "facts", "tag_ctr"]
    ),
    "build_matrix": Job(jobs.build_matrix, ["matrix"]),
    "train_clusters": Job(jobs.train_clusters, ["trainings"]),
    "assign_clusters": Job(jobs.assign_clusters, ["assignments"]),
    "compare_contents": Job(jobs.compare_contents, ["similarities"]),
    "total_cluster_ctr": Job(jobs.total_cluster_ctr, ["cluster_ctr"]),
    "score_users": Job(jobs.score_users, ["scores"]),
    "publish_scores": Job(jobs.publish_scores),
    "backfill_catalog": Job(upkeep.backfill_catalog),
    "backfill_tag_ctr": Job(upkeep.backfill_tag_ctr),
    "append_newcomers": Job(upkeep.append_newcomers),
    "refine_model": Job(upkeep.refine_model),
    "promote_candidate": Job(promotion.promote_candidate),
    "merge_daily_counts": Job(upkeep.merge_daily_counts),
    "roll_ctr_window": Job(upkeep.roll_ctr_window),
    "merge_similarities": Job(upkeep.merge_similarities),
}

_PROFILE_JOBS = ["build_facts", "build_matrix"]
_SCORING_JOBS = [
    "assign_clusters",
    "compare_contents",
    "total_cluster_ctr",
    "score_users",
]
PIPELINES = {
    # Compute and write scores from existing snapshots, without publishing.
    "scoring": [*_PROFILE_JOBS, *_SCORING_JOBS],
    # Full daily run with the saved model.
    "daily": ["ingest_catalog", *_PROFILE_JOBS, *_SCORING_JOBS, "publish_scores"],
    # Full daily run with a newly trained model.
    "retrain": [
        "ingest_catalog",
        *_PROFILE_JOBS,
        "train_clusters",
        *_SCORING_JOBS,
        "publish_scores",
    ],
}


def run(
    spark: SparkSession,
    name: str,
    run_date: date,
    settings: Settings,
    resume: bool = False,
) -> list[str]:
    """Run the named job or pipeline, and return the names of the jobs that ran.

    Jobs exchange data only through the warehouse, so running them individually gives the same
    result. With ``resume``, leading jobs are skipped as long as their outputs are all complete
    and no older than the upstream outputs. An error in any job aborts the run.
    """
    if name not in JOBS and name not in PIPELINES:
        raise UnknownJobError(
            f"unknown job {name!r}; choose from {', '.join([*PIPELINES, *JOBS])}"
        )
    job_names = PIPELINES.get(name, [name])
    if resume:
        job_names = job_names[
            _count_finished(
                job_names, Warehouse(spark, settings.warehouse_dir), run_date
            ) :
        ]
    for job_name in job_names:
        log.info("running %s for %s", job_name, run_date)
        start = time.monotonic()
        JOBS[job_name].work(StoredDay(spark, run_date, settings))
        log.info("finished %s in %.1f s", job_name, time.monotonic() - start)
    return list(job_names)


def _count_finished(job_names: list[str], warehouse: Warehouse, run_date: date) -> int:
    upstream_finish_time = 0
    for num_finished, job_name in enumerate(job_names):
        partitions = [
            getattr(warehouse, table).day_folder(run_date)
            for table in JOBS[job_name].outputs
        ]
        if not partitions or not all(
            partition.is_finished() for partition in partitions
        ):
            return num_finished
        finish_times = [partition.finished_at() for partition in partitions]
        if min(finish_times) < upstream_finish_time:
            return num_finished
        upstream_finish_time = max(finish_times)
    return len(job_names)
