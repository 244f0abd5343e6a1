"""Run source-specific Python code on the executors as a user-defined table function (UDTF)."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, struct, udtf

from flatledger.schemas import FEED_RECORDS, conform_to_schema

# Parses one raw input row into zero or more offers, each a mapping from field name to value.
Producer = Callable[[Row], Iterable[Mapping[str, object]]]

# Exceptions that a producer raises on unparseable input. Any other exception fails the task.
_PARSE_ERRORS = (ValueError, LookupError, RecursionError)


def produce_records(input_df: DataFrame, producer: Producer) -> DataFrame:
    """Apply ``producer`` to each input row and return feed records with that row's source and day.

    Records are serialized as JSON so that their field names and values reach the shared
    validation step unchanged. Unparseable input yields a malformed record with a null payload.
    """

    @udtf(returnType="payload string")
    class ProducerUDTF:
        def eval(self, row: Row) -> Iterator[tuple[str | None]]:
            try:
                for record in producer(row):
                    fields = dict(record) if isinstance(record, Mapping) else None
                    yield (json.dumps(fields, default=str),)
            except _PARSE_ERRORS:
                yield (None,)

    struct_df = input_df.select("source", "ds", struct("*").alias("row"))
    return conform_to_schema(
        struct_df.lateralJoin(ProducerUDTF(col("row").outer())), FEED_RECORDS
    )
