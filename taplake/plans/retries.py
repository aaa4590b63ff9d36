"""Remediation branch of the quality gate: retry failed feeds and escalate those with no successful attempt.

All feeds are retried together in batches called *waves*. A wave is a `PagedSource` with the next runs of each feed and day.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.monitoring.task_monitor import TaskMonitor, new_execution
from taplake.operators.joins import lookup_join
from taplake.operators.ordering import running_totals
from taplake.plans.ingestion import land_complete_runs
from taplake.plans.lakehouse import Lakehouse
from taplake.plans.silver import run_bronze_to_silver
from taplake.quality.quarantine import FILE_KEY
from taplake.quality.rules import DEFAULT_RULES, FieldRule
from taplake.quality.validation import validate_files, evaluate_runs
from taplake.schedule import INGESTION_TASK
from taplake.sources.extraction import Extraction
from taplake.sources.landing import FEED_DAY_KEY, LandingZone
from taplake.sources.paged_api import PagedSource
from taplake.storage.table import Table
from taplake.storage.workspace import discarding_steps, materialize

EXTRACTION = "extraction"
VALIDATION = "validation"
PASSED = "passed"
RECOVERED = "recovered"
ESCALATED = "escalated"

_ATTEMPT_SCHEMA = "run_id long, feed_id long, ingest_date date, wave int, failed_at string, problem string, records long"


def iter_retry_waves(
    source: PagedSource, single_attempt_waves: int = 4
) -> Iterator[PagedSource]:
    """Yield retry waves, treating the runs of each feed and day as successive attempts in `run_id` order.

    The first `single_attempt_waves` waves contain one attempt each. Later waves double in size, so a feed that
    fails thousands of times needs about a dozen waves. Runs fetched after a successful attempt are never used.
    """
    runs = source.metadata.select("run_id", *FEED_DAY_KEY)
    numbered_runs = materialize(
        running_totals(runs, FEED_DAY_KEY, ["run_id"], {"number": F.lit(1)})
    )
    offset = 0
    max_attempts = numbered_runs.agg(F.max("number")).first()[0] or 0
    while offset < max_attempts:
        wave_end = offset + 1 if offset < max(single_attempt_waves, 1) else 2 * offset
        wave_runs = numbered_runs.filter(F.col("number").between(offset + 1, wave_end))
        yield replace(
            source, metadata=source.metadata.join(wave_runs, "run_id", "left_semi")
        )
        offset = wave_end


@dataclass(frozen=True)
class RetryJob:
    """Retries each feed and day until a run passes validation or its runs are exhausted.

    Each attempt is staged in its own folder, so only successful attempts reach the lake's landing folder
    and silver. Attempts that fail validation are quarantined. If a feed and day never succeeds, a message
    for the ingestion team is stored in the quarantine but not sent. Reruns never duplicate files, rows or
    messages, and a rerun with the same `execution` label skips completed waves.
    """

    lake: Lakehouse
    rules: Sequence[FieldRule] = DEFAULT_RULES
    execution: str = field(default_factory=new_execution)
    attempts: int = 1

    @property
    def tries(self) -> Table:
        """The attempt log. `failed_at` and `problem` hold the failure stage and reason, and are null on success."""
        return Table(self.lake.spark, f"{self._folder}/tries", _ATTEMPT_SCHEMA)

    def run(self, waves: Iterable[PagedSource]) -> None:
        """Run the attempts, append the records of successful ones to silver, and escalate the remaining feeds."""
        lake = self.lake
        is_success = F.col("failed_at").isNull()
        for table in (self.tries, self._trial_zone.runs):
            table.create_if_absent()
        last_completed_wave = self.tries.read().agg(F.max("wave")).first()[0] or 0
        with discarding_steps(lake.spark):
            for wave, source in enumerate(waves, start=1):
                if wave > last_completed_wave:
                    with discarding_steps(lake.spark):
                        self._make_tries(source, wave)
                if self._without_pass(self.tries.read()).isEmpty():
                    break
            messages = build_escalation_messages(self._without_pass(self.tries.read()))
            lake.quarantine.messages.append_unseen(messages, [*FEED_DAY_KEY, "run_id"])
            successful_runs = self._trial_zone.landed_runs().join(
                self.tries.read().filter(is_success), "run_id", "left_semi"
            )
            lake.landing.copy_from(
                self._trial_zone,
                materialize(lake.landing.not_overtaken(successful_runs)),
            )
            run_bronze_to_silver(
                self._trial_zone.files_of(successful_runs),
                lake.silver,
                self._monitor,
                append=True,
            )

    def outcomes(self) -> DataFrame:
        """Return the attempt count (`tries`), last `run_id`, `outcome` and count of stored `messages` per feed and day."""
        is_success = F.col("failed_at").isNull()
        attempt_count = F.count("*")
        outcome = (
            F.when(~F.bool_or(is_success), ESCALATED)
            .when(attempt_count > 1, RECOVERED)
            .otherwise(PASSED)
        )
        feed_days = (
            self.tries.read()
            .groupBy(*FEED_DAY_KEY)
            .agg(
                attempt_count.alias("tries"),
                F.max("run_id").alias("run_id"),
                outcome.alias("outcome"),
                F.max_by("failed_at", F.when(~is_success, F.col("run_id"))).alias(
                    "last_failure"
                ),
                F.max(F.when(is_success, F.col("records"))).alias("passed_records"),
            )
        )
        join_keys = [*FEED_DAY_KEY, "run_id"]
        message_counts = (
            self.lake.quarantine.messages.read()
            .groupBy(*join_keys)
            .agg(F.count("*").alias("messages"))
        )
        return (
            feed_days.join(message_counts, join_keys, "left")
            .select(*feed_days.columns, "messages")
            .fillna(0)
        )

    @property
    def _folder(self) -> str:
        return f"{self.lake.execution_folder(self.execution)}/retries"

    @property
    def _trial_zone(self) -> LandingZone:
        return LandingZone(
            self.lake.spark, f"{self._folder}/landing", folder_per="run_id"
        )

    @property
    def _monitor(self) -> TaskMonitor:
        # Add a suffix so a daily job with the same label does not mistake these timings for its own completed tasks.
        return TaskMonitor(self.lake.metrics, f"{self.execution}-retries")

    def _without_pass(self, runs: DataFrame) -> DataFrame:
        """Filter `runs` to those whose feed and day has no successful attempt."""
        successful_feed_days = (
            self.tries.read().filter(F.col("failed_at").isNull()).select(*FEED_DAY_KEY)
        )
        return lookup_join(
            runs, successful_feed_days, FEED_DAY_KEY, ["run_id"], "left_anti"
        )

    def _make_tries(self, source: PagedSource, wave: int) -> None:
        """Extract, land and validate one wave. Attempts are logged last, so an interrupted wave is repeated on rerun."""
        staging_zone = self._trial_zone
        pending_source = replace(source, metadata=self._without_pass(source.metadata))
        with self._monitor.task(INGESTION_TASK):
            runs = land_complete_runs(
                Extraction(pending_source, f"{self._folder}/wave-{wave}"),
                staging_zone,
                self.attempts,
            )
        landed_runs = staging_zone.landed_runs().join(runs, "run_id", "left_semi")
        checked_files = materialize(
            validate_files(
                staging_zone.remaining_files_of(landed_runs).select(
                    *FILE_KEY, "content"
                ),
                self.rules,
            )
        )
        attempt_results = materialize(
            _drop_attempts_after_success(
                materialize(
                    _evaluate_attempts(runs, evaluate_runs(landed_runs, checked_files))
                )
            )
        )

        invalid_runs = attempt_results.filter(F.col("failed_at") == VALIDATION).select(
            "run_id"
        )
        if not invalid_runs.isEmpty():
            files = staging_zone.remaining_files_of(
                landed_runs.join(invalid_runs, "run_id", "left_semi")
            )
            self.lake.quarantine.hold(
                files,
                lookup_join(
                    checked_files, invalid_runs, ["run_id"], ["file_id"], "left_semi"
                ),
            )
        self.tries.append(attempt_results.withColumn("wave", F.lit(wave)))


def build_escalation_messages(failed_attempts: DataFrame) -> DataFrame:
    """Build one `message` per feed and day, with its last `run_id`. Failures are grouped by stage and reason for brevity."""
    failure_counts = failed_attempts.groupBy(*FEED_DAY_KEY, "failed_at", "problem").agg(
        F.count("*").alias("tries"), F.max("run_id").alias("run_id")
    )
    failure_text = F.format_string(
        "%d at %s (%s, last in run %d)", "tries", "failed_at", "problem", "run_id"
    )
    failure_summary = F.array_join(
        F.sort_array(F.collect_list(F.struct("run_id", failure_text.alias("text"))))[
            "text"
        ],
        "; ",
    )
    day = F.col("ingest_date").cast("string")
    message = F.format_string(
        "No try of feed %d passed for %s. Failures: %s.",
        "feed_id",
        day,
        failure_summary,
    )
    return failure_counts.groupBy(*FEED_DAY_KEY).agg(
        message.alias("message"), F.max("run_id").alias("run_id")
    )


def _evaluate_attempts(runs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add the failure stage and reason to extracted `runs`, using the validation verdicts of those that landed."""
    validation_error = (
        F.when(F.col("unreadable_files") > 0, "unreadable_files")
        .when(F.col("violations") > 0, "broken_rules")
        .when(F.col("count_flag") > 0, "wrong_count")
    )
    failed_at = F.when(F.isnotnull("problem"), EXTRACTION).when(
        F.isnotnull("flaw"), VALIDATION
    )
    return runs.join(
        verdicts.select("run_id", validation_error.alias("flaw")), "run_id", "left"
    ).select(
        "run_id",
        *FEED_DAY_KEY,
        "records",
        failed_at.alias("failed_at"),
        F.coalesce("problem", "flaw").alias("problem"),
    )


def _drop_attempts_after_success(attempts: DataFrame) -> DataFrame:
    first_success = (
        attempts.filter(F.col("failed_at").isNull())
        .groupBy(*FEED_DAY_KEY)
        .agg(F.min("run_id").alias("first_pass"))
    )
    with_first_success = lookup_join(
        attempts, first_success, FEED_DAY_KEY, ["run_id"], "left"
    )
    return with_first_success.filter(
        F.col("run_id") <= F.coalesce("first_pass", "run_id")
    ).drop("first_pass")
