"""Monthly audit log of created accounts, stored as quoted, semicolon-delimited CSV with CRLF line endings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.sources import files, schemas

FIELDS = (
    "dn",
    "display_name",
    "sn",
    "given_name",
    "cn",
    "san",
    "object_class",
    "upn",
    "account_control",
)
_STORED_SCHEMA = schemas.columns(" ".join((*FIELDS, "log_month", "batch")))


def _quote_field(field: str) -> Column:
    return F.concat_ws(
        "", F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
    )


@dataclass(frozen=True)
class AuditLog:
    """An audit log stored as headerless UTF-8 files under ``<folder>/log_month=<month>/batch=<run>``."""

    spark: SparkSession
    folder: str

    def append(self, month: str, batch: str, accounts: DataFrame) -> None:
        """Append one line of ``FIELDS`` per account. No-op if the batch is already logged."""
        lines = accounts.select(F.concat_ws(";", *map(_quote_field, FIELDS)))
        target = f"{self.folder}/log_month={month}/batch={batch}"
        files.publish(self.spark, target, lines.write.option("lineSep", "\r\n").text)

    def read(self) -> DataFrame:
        """Read the log for all months, returning ``log_month`` and the ``FIELDS`` columns."""
        if not files.children(self.spark, self.folder):
            return files.empty_table(self.spark, _STORED_SCHEMA).select(
                "log_month", *FIELDS
            )
        # With lineSep set to CRLF, the parser would also normalize a CRLF inside a value. With LF it
        # preserves values and skips the CR after the closing quote.
        reader = self.spark.read.schema(_STORED_SCHEMA).options(
            sep=";", escape='"', multiLine=True, lineSep="\n"
        )
        return reader.csv(self.folder).select("log_month", *FIELDS)
