"""Streaming jobs that publish to the topics: CSV file ingestion and dead-letter replay.

Each batch is written to two sinks. Both writes use the batch ID as an idempotency key, so if the job stops
between them, a restart skips the completed write and runs the remaining one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from candlemill.functions.periods import resolve_run_time
from candlemill.jobs.publish import publish_files
from candlemill.lake import Lake
from candlemill.operators.messages import decode_cells, encode_rows
from candlemill.operators.validation import validate
from candlemill.schemas import BAD_LINE, BYTES, LONG, TEXT, TIMESTAMP, columns
from candlemill.sources.batches import BatchFolder
from candlemill.sources.frames import cached
from candlemill.sources.topics import Topics
from candlemill.streaming.consumer import Consumer

DEAD_LETTER_OFFSET_HEADER = "dead_letter_offset"
PARKED_DEAD_LETTERS = columns(
    msg_offset=LONG,
    kafka_timestamp=TIMESTAMP,
    msg_value=BYTES,
    outcome=TEXT,
    error=TEXT,
    symbol=TEXT,
    date=TEXT,
)


def publish_arriving_files(files: DataFrame, lake: Lake, consumer: Consumer) -> None:
    """Validate a stream of whole CSV files and route each line to the price or dead-letter topic."""
    consumer.each_batch(
        files, lambda batch, batch_id: publish_files(lake, batch, batch_id)
    )


def revalidate(dead_letters: DataFrame, hold_cut_lines: bool = False) -> DataFrame:
    """Validate dead letters as-is against current rules; `outcome` is `replayed`, `rejected` or `unreadable`.

    `hold_cut_lines` also rejects records with a `bad_line` field, since their columns may be misaligned.
    """
    cells, error = col("cells"), col("error")
    outcome = (
        when(cells.isNull(), "unreadable")
        .when(error.isNull(), "replayed")
        .otherwise("rejected")
    )
    validated = validate(
        decode_cells(dead_letters).withColumn(
            BAD_LINE, when(lit(hold_cut_lines), cells[BAD_LINE])
        )
    )
    return validated.withColumns(
        {"outcome": outcome, "error": when(cells.isNotNull(), error)}
    )


def replay_dead_letters(
    dead_letters: DataFrame,
    topics: Topics,
    consumer: Consumer,
    hold_cut_lines: bool = False,
) -> DataFrame:
    """Republish each valid dead letter once. Park the rest with their raw payloads and return them."""
    parked = BatchFolder(
        dead_letters.sparkSession, consumer.path("parked"), PARKED_DEAD_LETTERS
    )
    is_valid = col("outcome") == "replayed"
    offset = col("msg_offset")

    def replay_batch(batch: DataFrame, batch_id: str) -> None:
        with cached(revalidate(batch, hold_cut_lines)) as validated:
            valid_df = validated.filter(is_valid).withColumns(
                {"msg_order": offset, DEAD_LETTER_OFFSET_HEADER: offset}
            )
            topics.publish(
                encode_rows(
                    valid_df,
                    resolve_run_time(),
                    [DEAD_LETTER_OFFSET_HEADER],
                    topics.names,
                ),
                batch_id,
            )
            parked.append(validated.filter(~is_valid), batch_id)

    consumer.each_batch(dead_letters, replay_batch)
    return parked.read()
