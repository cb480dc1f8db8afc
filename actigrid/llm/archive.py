"""Content-addressed WARC archive: payload bytes stored once, record headers kept exactly.

An archive is a folder with two Parquet tables. `payloads` holds each distinct payload under
its SHA-256; `headers` holds the exact header block of every record and the digest of its
payload. Joining the two gives back the original records. A record whose payload was already
stored by a record with a smaller id is a `revisit` that names the first one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.tables import read_table
from actigrid.session import scratch_path

# Payloads of fewer bytes are stored with every record as responses.
LEAST_SHARED_BYTES = 0
HEX_TO_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: each 5 hexadecimal digits are 4 digits of base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), *HEX_TO_BASE32)


def write_archive(records: DataFrame, folder: str, least_shared_bytes: int = LEAST_SHARED_BYTES) -> None:
    """Archive `records` (record_id long, uri string, payload binary) in a new `folder`.

    A null payload counts as empty, a null uri is left out of the header. Rows that share the
    smallest id of a payload are all responses. Records without an id are named `none` and come
    after those with one. Every record bears the time at which the archive is written, in UTC.
    An empty table gives an empty archive.
    """
    rows = records.select("record_id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    described = rows.select("record_id", "uri", F.sha2("payload", 256).alias("digest"), base32_sha1(F.col("payload")).alias("sha1"),
                            F.length("payload").cast("long").alias("bytes"))
    first = described.groupBy("digest").agg(F.min("record_id").alias("first_id"))
    later = F.coalesce(F.col("record_id") > F.col("first_id"), F.col("first_id").isNotNull())
    revisit = (F.col("bytes") >= least_shared_bytes) & later
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    name = lambda value: F.concat(F.lit("<urn:record:"), F.coalesce(value.cast("string"), F.lit("none")), F.lit(">"))
    written = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("record_id"))), line("WARC-Date", written),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("uri", r"[\r\n]", "")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", name(F.col("first_id"))), line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")), F.lit("\r\n"))
    (described.join(first, "digest").select(header.alias("header"), "digest")
     .write.option("compression", "zstd").parquet(f"{folder}/headers"))
    # Rows of equal digest hold equal bytes, so any of them will do; each task drops its own repeats before the one shuffle.
    (rows.select(F.sha2("payload", 256).alias("digest"), "payload").dropDuplicates(["digest"])
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))


def field(header: Column, name: str, value: str = r"([^\r\n]*)") -> Column:
    """A named field of a header block; null where it is absent."""
    found = F.regexp_extract(header, rf"(?m)^{name}: {value}$", 1)
    return F.when(found != "", found)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived record: header, payload, and the payload's digests, computed anew from its bytes.

    Fails if stored bytes do not match the digest under which they were stored.
    """
    payloads = (spark.read.parquet(f"{folder}/payloads")
                .withColumn("sha1", base32_sha1(F.col("payload"))).withColumn("bytes", F.length("payload").cast("long"))
                .withColumn("bytes", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("bytes"))
                            .otherwise(F.raise_error(F.lit("an archived payload does not match its digest")).cast("long"))))
    return spark.read.parquet(f"{folder}/headers").join(payloads, "digest")


def warc_bytes(records: DataFrame) -> DataFrame:
    """The WARC record of each row of `read_records`: header block, content block, and two line ends."""
    block = F.when(field(F.col("header"), "WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.select(F.concat(F.encode("header", "UTF-8"), block, F.lit(RECORD_END.encode())).alias("record"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page, read the archive back, and report each page's record."""
    folder = scratch_path(spark, "archive")
    pages = read_table(spark, data_dir, "pages")
    write_archive(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"),
                               F.encode("html", "UTF-8").alias("payload")), folder)
    header = F.col("header")
    number = r"<urn:record:(-?\d+)>"
    return read_records(spark, folder).select(
        field(header, "WARC-Record-ID", number).cast("long").alias("page_id"), F.col("bytes").alias("payload_bytes"),
        F.col("sha1").alias("payload_digest"), field(header, "WARC-Type").alias("record_type"),
        field(header, "WARC-Refers-To", number).cast("long").alias("refers_to"))
