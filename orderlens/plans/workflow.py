"""Resumable pipeline from raw CSV files to the warehouse and the results."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from orderlens.functions.expressions import union_with_label
from orderlens.operators.scorers import Lexicon, LexiconScorer, Scorer
from orderlens.plans import (
    funnel_report,
    segmentation_report,
    sentiment_report,
    warehouse_load,
)
from orderlens.schemas import EXPORT_SCHEMAS, WAREHOUSE_SCHEMAS, create_summary_df
from orderlens.sources.csv_files import read_csv
from orderlens.sources.exports import CsvExports
from orderlens.sources.files import join
from orderlens.sources.results import ResultFolder
from orderlens.sources.versions import VersionedFolder
from orderlens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Stages in execution order, mapped to their outputs.
STAGES = {
    "build_warehouse": tuple(WAREHOUSE_SCHEMAS),
    "funnel_report": funnel_report.OUTPUTS,
    "sentiment_report": sentiment_report.OUTPUTS,
    "segmentation_report": segmentation_report.OUTPUTS,
}
# Downstream stages read a stage's outputs, so they become stale when it reruns.
_DOWNSTREAM_STAGES = {
    "build_warehouse": ("funnel_report", "sentiment_report", "segmentation_report"),
    "sentiment_report": ("segmentation_report",),
}
# An output's size is its row count, except for cluster summaries. Those use the number of input
# rows they cover, which does not depend on the fitted model.
_OUTPUT_SIZE_EXPRS = {
    sentiment_report.TOPICS: "coalesce(sum(count), 0)",
    segmentation_report.PROFILES: "coalesce(sum(customer_count), 0)",
    segmentation_report.CROSSTAB: "max(bigint(NULL))",
}
_OUTPUT_COLUMNS = {
    "output": "string",
    "stage": "string",
    "run_no": "int",
    "size": "bigint",
}


class _ProgressEntry(NamedTuple):
    run_no: int
    stage: str
    state: str


@dataclass(frozen=True)
class Workflow:
    """Runs the stages, which exchange data only through the warehouse and the result folder.

    Progress is persisted with the results, so another process can resume. Without a ``scorer``,
    reviews are scored with the ``sentiment_lexicon`` export, truncated to ``max_tokens`` if set.
    """

    exports: CsvExports
    warehouse: Warehouse
    results: ResultFolder
    scorer: Scorer | None = None
    max_tokens: int | None = None

    def run(self, stop_after: str | None = None, from_scratch: bool = False) -> bool:
        """Run the unfinished stages in order, or all stages if ``from_scratch`` is set.

        Results are published once the last stage finishes. Returns False if the load is rejected.
        """
        if stop_after is not None and stop_after not in STAGES:
            raise ValueError(f"There is no stage {stop_after}.")
        run_no = self._next_run_no()
        for stage in STAGES:
            latest_entry = self._progress().get(stage)
            if latest_entry and latest_entry.state == "finished" and not from_scratch:
                logger.info(
                    "Skipping %s, which run %d finished.", stage, latest_entry.run_no
                )
            elif not self._attempt(stage, run_no):
                return False
            if stage == stop_after:
                break
        if stage == list(STAGES)[-1]:
            self.results.publish()
        return True

    def run_stage(self, stage: str) -> bool:
        """Run a single stage, even if it already finished. Return False for a rejected load."""
        if stage not in STAGES:
            raise ValueError(f"There is no stage {stage}.")
        return self._attempt(stage, self._next_run_no())

    def outputs(self) -> DataFrame:
        """List the outputs of finished or rejected stages, with their run number and stored size."""
        completed = [
            entry for entry in self._progress().values() if entry.state != "started"
        ]
        producers = {
            output: entry for entry in completed for output in STAGES[entry.stage]
        }
        output_dfs = {
            name: (
                self.warehouse.table
                if name in WAREHOUSE_SCHEMAS
                else self.results.read_optional
            )(name)
            for name in producers
        }
        size_dfs = {
            name: df.selectExpr(f"{_OUTPUT_SIZE_EXPRS.get(name, 'count(*)')} AS size")
            for name, df in output_dfs.items()
            if df is not None
        }
        sizes = dict(union_with_label(size_dfs, "output").collect()) if size_dfs else {}
        rows = [
            (name, entry.stage, entry.run_no, sizes.get(name, 0))
            for name, entry in producers.items()
        ]
        return create_summary_df(self.results.spark, rows, _OUTPUT_COLUMNS)

    def _attempt(self, stage: str, run_no: int) -> bool:
        journal = self._journal()
        journal.mark(f"{run_no}-{stage}-started")
        accepted = True
        if stage == "build_warehouse":
            accepted = warehouse_load.run(self.exports, self.warehouse).accepted
        elif stage == "funnel_report":
            funnel_report.run(self.warehouse, self.results)
        elif stage == "sentiment_report":
            sentiment_report.run(
                self.warehouse, self.results, self.scorer or self._word_scorer()
            )
        else:
            segmentation_report.run(self.warehouse, self.results)
        journal.mark(f"{run_no}-{stage}-{'finished' if accepted else 'refused'}")
        return accepted

    def _word_scorer(self) -> Scorer:
        name = "sentiment_lexicon"
        path = self.exports.path(name)
        lexicon_df = read_csv(
            self.exports.spark, path, EXPORT_SCHEMAS[name], missing_markers=()
        )
        return LexiconScorer(Lexicon(lexicon_df.dropna()), self.max_tokens)

    def _journal(self) -> VersionedFolder:
        return VersionedFolder(
            self.results.spark, join(self.results.location, "progress")
        )

    def _entries(self) -> list[_ProgressEntry]:
        labels = (version.label.split("-") for version in self._journal().versions())
        return [
            _ProgressEntry(int(run_no), stage, state) for run_no, stage, state in labels
        ]

    def _next_run_no(self) -> int:
        return 1 + max((entry.run_no for entry in self._entries()), default=0)

    def _progress(self) -> dict[str, _ProgressEntry]:
        """Return the latest entry for each stage, excluding stages invalidated by an upstream run."""
        progress = {}
        for entry in self._entries():
            progress[entry.stage] = entry
            if entry.state == "finished":
                for downstream_stage in _DOWNSTREAM_STAGES.get(entry.stage, ()):
                    progress.pop(downstream_stage, None)
        return progress
