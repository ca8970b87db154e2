"""Document collections in any format supported by a Spark data source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.schemas import TWEET_DOCUMENTS, USERS, Fields, to_schema_ddl
from feedlens.sources.tables import Table

# By default, the JSON writer drops null fields and truncates timestamps to milliseconds.
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Connector options that turn an append into an upsert on user_id, updating only the supplied fields.
_UPSERT_OPTIONS = {
    "mongodb": {
        "idFieldList": "user_id",
        "operationType": "update",
        "upsertDocument": "true",
    }
}


@dataclass(frozen=True)
class DocumentCollection:
    """A collection stored as JSON files by default. For a document store, pass its connector's format and options."""

    fields: ClassVar[Fields]
    json_output: ClassVar[Mapping[str, str]] = _JSON_WRITE_OPTIONS

    location: str | None
    format: str = "json"
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, mode: str = "errorifexists") -> None:
        """Write one document per row. Use ``mode="append"`` with a connector that upserts by key."""
        if mode not in ("errorifexists", "append"):
            raise ValueError(
                "A collection is created or appended to, never overwritten"
            )
        options = {
            **(self.json_output if self.format == "json" else {}),
            **self.options,
        }
        df.select(*self.fields).write.format(self.format).options(**options).mode(
            mode
        ).save(self.location)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the collection with its declared schema. Other fields are ignored."""
        options = {"mode": "FAILFAST", **self.options}
        return (
            spark.read.format(self.format)
            .options(**options)
            .schema(to_schema_ddl(self.fields))
            .load(self.location)
        )


class UserDocuments(DocumentCollection):
    """One flat document per user."""

    fields = USERS


class TweetDocuments(DocumentCollection):
    """One denormalized document per tweet, with its author, hashtags, mentions and URLs.

    Every document repeats its field names and its author, so JSON files are gzipped unless ``options`` overrides
    ``compression``. Gzip files are not splittable, so the number of records per file is capped.
    """

    fields = TWEET_DOCUMENTS
    json_output = _JSON_WRITE_OPTIONS | {
        "compression": "gzip",
        "maxRecordsPerFile": "100000",
    }


class JsonUserTable:
    """A user table backed by a folder of JSON Lines files.

    Files cannot be updated in place, so each upsert writes a new snapshot of the collection to a subfolder.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._lines = Table(spark, path, {"value": "string"}, format="text")

    def documents(self) -> DataFrame:
        """Return the raw JSON of each current document in the ``value`` column."""
        return self._lines.read().filter(F.col("value").rlike(r"\S"))

    def read(self, columns: Sequence[str] = tuple(USERS)) -> DataFrame:
        """Read the given fields of every document as typed columns."""
        return self.documents().select(F.inline(F.array(self._parsed(columns))))

    def version(self) -> str:
        """Return a version string that changes with every write."""
        return self._lines.version()

    def upsert(self, users_df: DataFrame, load_name: str | None = None) -> None:
        """Upsert ``users_df``, which must be unique on ``user_id``. Extra fields in stored documents are preserved."""
        existing_df = self.documents().withColumn(
            "user_id", self._parsed(["user_id"])["user_id"]
        )
        updates_df = users_df.select(
            "user_id", F.to_json(F.struct(*USERS), _JSON_WRITE_OPTIONS).alias("profile")
        )
        field_map = F.from_json("value", "map<string, variant>")
        extra_json = F.to_json(
            F.map_filter(field_map, lambda key, _: ~key.isin(*USERS))
        )
        merged_json = F.concat(
            F.left(extra_json, F.length(extra_json) - 1),
            F.lit(","),
            F.substr("profile", F.lit(2)),
        )
        document = F.when(F.col("profile").isNull(), F.col("value")).when(
            extra_json != "{}", merged_json
        )
        joined_df = existing_df.join(updates_df, "user_id", "full")
        self._lines.replace(
            joined_df.select(F.coalesce(document, "profile").alias("value")), load_name
        )

    @staticmethod
    def _parsed(columns: Sequence[str]):
        return F.from_json(
            "value",
            to_schema_ddl({name: USERS[name] for name in columns}),
            {"mode": "FAILFAST"},
        )


class ConnectorUserTable:
    """A user table backed by a document store collection. The connection URI comes from the connector's config."""

    def __init__(self, spark: SparkSession, collection: str, format: str) -> None:
        if format not in _UPSERT_OPTIONS:
            raise ValueError(
                f"Users are stored as parquet, json or {' or '.join(_UPSERT_OPTIONS)}, not as {format}"
            )
        self.spark = spark
        self._documents = UserDocuments(
            None, format, {"collection": collection, **_UPSERT_OPTIONS[format]}
        )

    def read(self, columns: Sequence[str] = tuple(USERS)) -> DataFrame:
        """Read the given fields of every document as typed columns."""
        return self._documents.read(self.spark).select(*columns)

    def version(self) -> str:
        """Return a checksum of all profiles, since a collection has no version of its own."""
        return str(
            self.read()
            .agg(F.bit_xor(F.xxhash64(F.to_json(F.struct(*USERS)))))
            .first()[0]
        )

    def upsert(self, users_df: DataFrame, load_name: str | None = None) -> None:
        """Upsert ``users_df``. The write is idempotent, so ``load_name`` is unused."""
        self._documents.write(users_df, mode="append")
