"""The daily job: extract and land data, validate and route runs, build silver, publish gold."""

import hashlib
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from taplake.monitoring.task_monitor import TaskMonitor, new_execution
from taplake.plans.gold import run_silver_to_gold
from taplake.plans.ingestion import run_ingestion
from taplake.plans.lakehouse import Lakehouse
from taplake.plans.silver import run_bronze_to_silver
from taplake.quality.quarantine import validate_and_quarantine_runs
from taplake.quality.rules import DEFAULT_RULES, FieldRule
from taplake.quality.validation import VERDICT_SCHEMA, filter_passing_runs
from taplake.schedule import GOLD_TASK, INGESTION_TASK, SILVER_TASK
from taplake.sources.extraction import Extraction
from taplake.sources.paged_api import PagedSource
from taplake.storage.paths import StoragePath
from taplake.storage.table import Table
from taplake.storage.workspace import discarding_steps

log = logging.getLogger(__name__)


def log_failed_runs(verdicts: DataFrame) -> None:
    """Log a warning with the number of runs that failed validation. This is the default `on_failure` callback."""
    log.warning(
        "%d runs failed validation and wait in the quarantine.", verdicts.count()
    )


@dataclass(frozen=True)
class DailyJob:
    """One execution of the daily job, which can be interrupted at any point and resumed.

    Restarting with the same `execution` label skips completed tasks, and an incomplete extraction
    requests only its missing pages. A task is complete once its timing record shows success, and
    validation once its verdicts are written, so resuming relies only on persisted state. A new
    label reruns every task.

    Each page is requested up to `attempts` times. Silver is rebuilt from the landed runs of `days`,
    which defaults to all days in the landing folder. With `append`, silver keeps its existing rows
    and only new rows from those days are added, which avoids rereading older files. If any runs fail
    validation, `on_failure` is called with their verdicts, for example to send an alert.
    Runs that passed the same rules in the previous execution are revalidated only if this execution
    lands them again or `revalidate` is set. Set it after landed files have been lost or modified.
    """

    source: PagedSource
    lake: Lakehouse
    rules: Sequence[FieldRule] = DEFAULT_RULES
    execution: str = field(default_factory=new_execution)
    days: Collection[date] | None = None
    attempts: int = 1
    append: bool = False
    on_failure: Callable[[DataFrame], None] = log_failed_runs
    revalidate: bool = False

    @property
    def verdicts(self) -> Table:
        """This execution's validation results, one row per landed run."""
        return self._verdicts_of(self.execution)

    def run(self) -> bool:
        """Run the remaining tasks. Return False, leaving silver and gold unchanged, if no run passes validation."""
        lake = self.lake
        monitor = TaskMonitor(lake.metrics, self.execution)
        finished_tasks = monitor.finished_tasks()
        with discarding_steps(lake.spark):
            if INGESTION_TASK not in finished_tasks:
                run_ingestion(self._extraction, lake.landing, monitor, self.attempts)
            if not self.verdicts.is_finished():
                self.validate()

            passing_runs = filter_passing_runs(
                lake.landing.landed_runs(self.days), self.verdicts.read()
            )
            if passing_runs.isEmpty():
                log.warning(
                    "No run passed validation; see %s and %s.",
                    self.verdicts.path,
                    lake.quarantine.folder,
                )
                return False
            if SILVER_TASK not in finished_tasks:
                run_bronze_to_silver(
                    lake.landing.files_of(passing_runs),
                    lake.silver,
                    monitor,
                    append=self.append,
                )
            if GOLD_TASK not in finished_tasks:
                run_silver_to_gold(lake.silver, lake.gold, monitor)
        return True

    def validate(self) -> None:
        """Validate the landed files against the rules and the record totals captured at extraction."""
        landing = self.lake.landing
        cached = self._earlier_passes()
        runs = landing.landed_runs(self.days)
        if cached:
            cached, runs = cached.join(runs, "run_id", "left_semi"), runs.join(
                cached, "run_id", "left_anti"
            )
        verdicts = validate_and_quarantine_runs(
            runs, landing.remaining_files_of, self.rules, self.lake.quarantine
        )
        failures = verdicts.filter("verdict > 0")
        # Writing the verdicts commits this step, so alert first: a restart may repeat the alert but never lose it.
        if not failures.isEmpty():
            self.on_failure(failures)
        self.verdicts.overwrite(verdicts.unionByName(cached) if cached else verdicts)
        self._last_validation.write_text(self.execution)

    @property
    def _extraction(self) -> Extraction:
        return Extraction(self.source, self.lake.execution_folder(self.execution))

    @property
    def _last_validation(self) -> StoragePath:
        """The marker file holding the label of the latest execution that validated with these rules."""
        rules_hash = hashlib.sha256(repr(sorted(self.rules)).encode()).hexdigest()[:16]
        return StoragePath(
            self.lake.spark, f"{self.lake.operations}/last_validation/{rules_hash}"
        )

    def _verdicts_of(self, execution: str) -> Table:
        path = f"{self.lake.execution_folder(execution)}/verdicts"
        return Table(self.lake.spark, path, f"{VERDICT_SCHEMA}, branch string")

    def _earlier_passes(self) -> DataFrame | None:
        """Return the previous execution's passing verdicts that can be reused.

        Return None if `revalidate` is set, there is no previous execution, or its folder has expired.
        """
        previous_execution = (
            None if self.revalidate else self._last_validation.read_text()
        )
        if (
            not previous_execution
            or not self._verdicts_of(previous_execution).is_finished()
        ):
            return None
        passing_verdicts = (
            self._verdicts_of(previous_execution).read().filter("verdict = 0")
        )
        return passing_verdicts.join(
            self._extraction.plans.read_or_empty(), "run_id", "left_anti"
        )
