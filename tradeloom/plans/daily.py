"""The daily job: clean, join, encode and stream the five raw inputs, then publish the ten reports."""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tradeloom import schemas
from tradeloom.functions.sql_text import with_expressions
from tradeloom.operators.audits import reconcile_rows
from tradeloom.operators.encoding import UNKNOWN_CODE, decode, encode
from tradeloom.operators.lookups import load_vocabulary, save_vocabulary
from tradeloom.operators.sampling import SEED, STREAM_FRACTION, split_exact
from tradeloom.operators.vocabulary import STANDARD_ORDERS, Vocabulary, fit_vocabulary
from tradeloom.plans.cleaning import load_merged_trades
from tradeloom.plans.reporting import publish_reports, read_reports
from tradeloom.session import run_concurrently
from tradeloom.sources import files
from tradeloom.sources.scratch import scratch_scope
from tradeloom.sources.stores import FolderStore, TableStore, publish_copy
from tradeloom.streaming.consumers import PublishedFinalTable
from tradeloom.streaming.producer import publish_trades, to_messages
from tradeloom.streaming.topics import (
    FolderTopic,
    Topic,
    get_last_message_ids,
    build_after_ids_predicate,
)

log = logging.getLogger(__name__)


@dataclass
class DailyRun:
    """A pipeline run that reads ``source``, writes files to ``output`` and publishes tables to ``target``.

    Each stage reads the previous stage's persisted output and overwrites its own, so any stage can be rerun.
    Completed stages are checkpointed under ``run_id``: restarting with the same id resumes after the last completed
    stage, and a new id starts from the beginning.

    The merged and encoded trades and their lookups are always written to ``output``, so it can serve as a data folder.
    Reports are also published there if no ``target`` is set. Held-out rows are streamed through ``topic``, without
    affecting its other messages. The default is a folder-backed topic in ``output``.

    Every value in ``fitted_groups`` gets an indicator column. Exclude a group if its values are too dirty to one-hot
    encode; it then gets only its standard indicators, which are all that the reports need.
    """

    source: FolderStore
    output: FolderStore
    target: TableStore | None = None
    run_id: str | None = None
    dampen: bool = True
    stream_fraction: float = STREAM_FRACTION
    seed: int = SEED
    label_orders: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: STANDARD_ORDERS
    )
    topic: Topic | None = None
    fitted_groups: Sequence[str] = schemas.ONE_HOT_COLUMNS

    def __post_init__(self) -> None:
        self.spark = self.output.spark
        self.target = self.target or self.output
        self.run_id = self.run_id or uuid.uuid4().hex
        self._own_topic = FolderTopic(
            self.spark, f"{self.output.root}/trade_messages.parquet"
        )
        self.topic = self.topic or self._own_topic

    def finished_run_id(self) -> str | None:
        """Return the id of the latest run in ``output`` if it completed all stages, otherwise ``None``."""
        progress = self._progress()
        return progress["run_id"] if "publish" in progress.get("finished", ()) else None

    def run(self) -> dict[str, DataFrame]:
        """Run the remaining stages and return the ten reports."""
        finished = self._finished_stages()
        self._note(finished)
        for stage in (self.merge, self.split_and_encode, self.consume, self.publish):
            if stage.__name__ in finished:
                log.info(
                    "run %s has already finished the stage %s",
                    self.run_id,
                    stage.__name__,
                )
                continue
            with scratch_scope(self.spark):
                stage()
            finished.append(stage.__name__)
            self._note(finished)
        return read_reports(self.spark, self.target)

    def merge(self) -> None:
        """Write the cleaned inputs and the imputation lookup, and overwrite the merged table."""
        load_merged_trades(self.source, self.output, self.target, self.dampen)

    def split_and_encode(self) -> None:
        """Save the lookups, initialize the final table with the batch rows, and send the held-out rows to the topic."""
        merged = self.output.read("merged_trades")
        excluded_groups = set(schemas.ONE_HOT_COLUMNS) - set(self.fitted_groups)
        fit_input = with_expressions(
            merged, dict.fromkeys(excluded_groups, "string(NULL)")
        )
        # Fit on all rows so that a rare category gets an indicator even if it only appears in the streamed split.
        vocabulary, (held_out, batch) = run_concurrently(
            self.spark,
            [
                lambda: fit_vocabulary(
                    fit_input, self.label_orders, always=schemas.STANDARD_CATEGORIES
                ),
                lambda: split_exact(merged, self.stream_fraction, self.seed),
            ],
        )

        run_concurrently(
            self.spark,
            [
                lambda: self._final_table(vocabulary).start_afresh(
                    encode(batch, vocabulary)
                ),
                lambda: self._send(held_out),
                lambda: save_vocabulary(self.spark, self.output.as_csv(), vocabulary),
            ],
        )

    def consume(self) -> None:
        """Encode this run's messages with the saved lookups and append them to the final table."""
        self._final_table(self.vocabulary()).catch_up(
            self._of_this_run(self.topic.stream())
        )

    def publish(self) -> None:
        """Overwrite the ten reports and the display table.

        If ``target`` differs from ``output``, also copy the encoded table and lookups to it.
        """
        vocabulary, encoded = run_concurrently(
            self.spark, [self.vocabulary, lambda: self.output.read("encoded_trades")]
        )
        jobs = [
            lambda: publish_reports(encoded, self.target),
            lambda: self.output.as_csv(gzip=True).replace(
                "display_trades", decode(encoded, vocabulary)
            ),
        ]
        if self.target != self.output:
            jobs.append(lambda: publish_copy(self.target, "encoded_trades", encoded))
            jobs.append(lambda: save_vocabulary(self.spark, self.target, vocabulary))
        run_concurrently(self.spark, jobs)

    def reconcile(self, group_by: Sequence[str] = ("stock_ticker",)) -> DataFrame:
        """Compare the published encoded table, row by row, with a full batch encoding of the merged table."""
        expected = encode(self.output.read("merged_trades"), self.vocabulary())
        return reconcile_rows(expected, self.target.read("encoded_trades"), group_by)

    def vocabulary(self) -> Vocabulary:
        """Load the label codes and indicators saved by this run."""
        return load_vocabulary(self.output.as_csv())

    def messages(self) -> DataFrame:
        """Return the messages produced by this run."""
        return self._of_this_run(self.topic.read())

    def _send(self, held_out: DataFrame) -> None:
        """Send the held-out rows to the topic.

        A shared topic retains messages from earlier runs and failed attempts, so this attempt's id range is recorded.
        """
        span = None
        if self.topic == self._own_topic:
            self._own_topic.send(to_messages(held_out), afresh=True)
            self._own_topic.send_end_marker()
        else:
            previous_ids = get_last_message_ids(self.topic)
            publish_trades(held_out, self.topic)
            span = {"after": previous_ids, "through": get_last_message_ids(self.topic)}
        files.write_text(
            self.spark, f"{self.output.root}/message_span.json", json.dumps(span)
        )

    def _of_this_run(self, messages: DataFrame) -> DataFrame:
        span = json.loads(
            files.read_text(self.spark, f"{self.output.root}/message_span.json")
        )
        if span is None:
            return messages
        return messages.filter(
            f"{build_after_ids_predicate(span['after'])} AND NOT {build_after_ids_predicate(span['through'])}"
        )

    def _final_table(self, vocabulary: Vocabulary) -> PublishedFinalTable:
        path = f"{self.output.root}/encoded_trades.parquet"
        columns = vocabulary.indicator_columns
        return PublishedFinalTable(
            self.spark, path, vocabulary, unknown=UNKNOWN_CODE, indicators=columns
        )

    def _progress(self) -> dict:
        return json.loads(
            files.read_text(self.spark, f"{self.output.root}/progress.json") or "{}"
        )

    def _finished_stages(self) -> list[str]:
        progress = self._progress()
        return progress["finished"] if progress.get("run_id") == self.run_id else []

    def _note(self, finished: list[str]) -> None:
        progress = json.dumps({"run_id": self.run_id, "finished": finished})
        files.write_text(self.spark, f"{self.output.root}/progress.json", progress)
