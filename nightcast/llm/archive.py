"""Content-addressed web archive: payloads are deduplicated by SHA-256 and record headers are stored verbatim."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.functions.parsing import once
from nightcast.llm.support.lookups import materialize_lookup_table
from nightcast.llm.warc import split_records
from nightcast.storage.scratch import materialize
from nightcast.storage.warehouse import Warehouse


class Archive:
    """WARC store backed by the ``payloads`` (digest, payload) and ``headers`` (header, trailer, digest, checksum) tables.

    Records without a payload, such as revisits, have a null digest. ``checksum`` is a second, independent payload
    hash stored per record so that digest collisions are detected.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.payloads = warehouse.table("payloads")
        self.headers = warehouse.table("headers")

    def add(self, records: DataFrame) -> None:
        """Append ``records``, including duplicates, writing only the payloads that are not already stored.

        Null records are skipped and other columns are ignored. Payloads are committed before the headers that
        reference them, so a failure between the two writes leaves the archive readable.
        """
        record_parts = split_records(records).withColumn(
            "digest", once(F.when(F.length("payload") > 0, _hash_payload("payload")))
        )
        headers = materialize(
            record_parts.select(
                "header", "trailer", "digest", F.xxhash64("payload").alias("checksum")
            )
        )
        self.payloads.append(
            self._missing_payloads(record_parts.filter("digest IS NOT NULL"), headers)
        )
        self.headers.append(headers)

    def records(self) -> DataFrame:
        """Reconstruct every record byte for byte. Evaluating the result raises if a payload is missing or corrupt."""
        digest_matches = (_hash_payload("payload") == F.col("digest")).alias("intact")
        headers = self.headers.read()
        joined = headers.filter("digest IS NOT NULL").join(
            self.payloads.read().select("*", digest_matches), "digest", "left"
        )
        verified = F.when(
            F.col("intact") & (F.xxhash64("payload") == F.col("checksum")),
            F.col("payload"),
        )
        payload = verified.otherwise(
            F.raise_error(
                F.concat(F.lit("missing or damaged payload "), F.hex("digest"))
            )
        )
        header_only_records = headers.filter("digest IS NULL").select(
            F.concat("header", "trailer")
        )
        return joined.select(
            F.concat("header", payload, "trailer").alias("record")
        ).union(header_only_records)

    def _missing_payloads(
        self, record_parts: DataFrame, headers: DataFrame
    ) -> DataFrame:
        """Return distinct new payloads. Duplicates are found from the headers, so unique payloads avoid a shuffle."""
        digests = headers.filter("digest IS NOT NULL").select(
            "digest", "checksum", F.lit(False).alias("stored")
        )
        if self.payloads.exists():
            digests = digests.union(
                self.payloads.read().select("digest", F.lit(None), F.lit(True))
            )
        digest_stats = digests.groupBy("digest").agg(
            F.count("*").alias("sightings"),
            F.max("stored").alias("stored"),
            (F.min("checksum") != F.max("checksum")).alias("collides"),
        )
        duplicates = materialize_lookup_table(digest_stats.filter("sightings > 1"))
        if not duplicates.filter("collides").isEmpty():
            raise ValueError("different payloads have the same SHA-256")
        payloads = record_parts.select("digest", "payload")
        new_duplicates = duplicates.filter("NOT stored")
        unique_payloads = payloads.join(duplicates, "digest", "left_anti")
        if new_duplicates.isEmpty():
            return unique_payloads
        return unique_payloads.union(
            payloads.join(new_duplicates, "digest", "left_semi").distinct()
        )


def _hash_payload(payload_col: str) -> Column:
    return F.unhex(F.sha2(payload_col, 256))
