"""Write pages as WARC archives, and read archives back by verified record boundaries.

The text that starts a record can also stand inside a payload. Reading therefore cuts the
files at every such place, and each piece names, by its stated length, the offset at which the
next record must start. Following these from the start of a file reaches the true records;
all other places are part of a payload. Pointer jumping doubles the reach with each step.
A record whose length leads nowhere is broken; the chain goes on at the next one that leads on.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from carelens.llm.text import stored, text_of
from carelens.operators.joins import bounded_broadcast

#: Starts each record that is written.
MAGIC = "WARC/1.0\r\n"

#: Starts a record of any version that is read: 1.0 and 1.1 differ in nothing else that matters here.
START = "WARC/1."

#: Names a page in record headers.
URN = "urn:page:"

_BREAK = "\r\n\r\n"


@F.arrow_udf(StringType())
def _base32(digests: pa.Array) -> pa.Array:
    return pa.array([d and base64.b32encode(bytes.fromhex(d)).decode() for d in digests.to_pylist()], pa.string())


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``sha1`` and ``refers_to`` to pages (``id``, ``payload``).

    Of equal payloads the one with the largest id is the original, and the others refer to it.
    """
    marked = pages.withColumns({"sha1": F.sha1(F.col("payload").cast("binary")), "bytes": F.octet_length("payload")})
    originals = marked.groupBy("sha1", "bytes").agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    originals = bounded_broadcast(stored(originals.drop("copies"), "page-originals"))
    other = F.when(F.col("original") != F.col("id"), F.col("original"))
    return marked.join(originals, ["sha1", "bytes"], "left").withColumn("refers_to", other).drop("original", "bytes")


def write_archives(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", compression: str = "gzip"
) -> None:
    """Write a record for each page; each file below ``path`` is an archive of its own.

    A null payload counts as empty, a null id or url leaves its header empty. Pages that repeat
    an original's payload become revisit records without payload.
    """
    rows = pages.select(
        F.col(id_column).alias("id"), F.regexp_replace(text_of(url_column), r"[\x00-\x20]", "%20").alias("url"), text_of(payload_column).alias("payload")
    )
    line = lambda name, value: F.concat(F.lit(f"{name}: "), F.coalesce(value.cast("string"), F.lit("")), F.lit("\r\n"))
    page = lambda of: F.concat(F.lit(f"<{URN}"), F.coalesce(of.cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"), line("Content-Length", F.octet_length("payload")), F.lit("\r\n"))
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, head).otherwise(F.concat(head, "payload"))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page(F.col("id"))),
        F.when(revisit, line("WARC-Refers-To", page(F.col("refers_to")))).otherwise(""),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32("sha1"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length("block")),
        F.lit("\r\n"),
        F.col("block"),
        F.lit("\r\n\r"),  # the writer ends each row with the last line feed
    )
    with_originals(rows).withColumn("block", block).select(record).write.option("compression", compression).text(path)


def _header(name: str, text: Column) -> Column:
    found = F.regexp_extract(text, rf"(?i)(?:^|\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _first_from(marked: np.ndarray) -> np.ndarray:
    """For each place the first marked one at or after it; their number where there is none."""
    places = np.where(marked, np.arange(len(marked)), len(marked))
    return np.minimum.accumulate(places[::-1])[::-1]


def _reached(offset: np.ndarray, following: np.ndarray, end: int) -> np.ndarray:
    """Which of the sorted offsets are sound records that the chain from the first one passes through.

    A record is sound if its successor stands at a known offset, or if it ends with the file, whose
    last blank lines may be missing. From any other the chain goes on at the next sound one.
    """
    n = len(offset)
    place = np.searchsorted(offset, following)
    known = offset[np.minimum(place, n - 1)] == following
    sound = known | (np.abs(following - end) <= len(_BREAK))
    jump = np.append(np.where(known, place, np.where(sound, n, _first_from(sound))), n)
    reached = np.zeros(n + 1, bool)
    reached[0] = True
    while True:
        more = reached.copy()
        more[jump[reached]] = True
        if np.array_equal(more, reached):
            return reached[:n] & sound
        reached, jump = more, jump[jump]


def _following(offset: np.ndarray, starts: np.ndarray, head: np.ndarray, stated: np.ndarray) -> np.ndarray:
    """Where the record after each piece must start; -1 for pieces that start no record.

    ``head`` has the bytes up to the header's end and ``stated`` the length in it, or -1. A header that
    names ``START`` itself, as an address can, was cut there: its end or length stands in a later piece.
    """
    n = len(offset)
    end, length = _first_from(head >= 0), _first_from(stated >= 0)
    next_start = np.append(_first_from(starts), n)[1:]
    whole = starts & (end < next_start) & (length <= end)
    end, length = np.minimum(end, n - 1), np.minimum(length, n - 1)
    return np.where(whole, offset[end] + head[end] + stated[length] + 2 * len(_BREAK), -1)


def _owners(table: pa.Table) -> pa.Table:
    """For the pieces of one file: the record that each belongs to, as the number of its first piece.

    A piece outside all sound records is ``lost`` and stands alone.
    """
    table = table.sort_by([("block", "ascending"), ("piece", "ascending")])
    piece, size, starts, head, stated = (table.column(c).to_numpy() for c in ("piece", "size", "starts", "head", "stated"))
    offset = np.cumsum(size) - size
    following = _following(offset, starts.astype(bool), head, stated)
    # The first piece is what stands before the first record.
    sound = np.append(False, _reached(offset[1:], following[1:], size.sum())) if len(piece) > 1 else np.zeros(len(piece), bool)
    places = np.arange(len(piece))
    owner = np.maximum.accumulate(np.where(sound, places, -1))
    lost = (owner < 0) | (offset >= np.where(owner < 0, 0, following[owner]))
    owner = np.where(lost, places, owner)
    kept = ~lost | (size > len(START))
    return pa.table({"piece": piece[kept], "record": piece[owner[kept]], "part": (places - owner)[kept], "lost": lost[kept]})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all archives below ``path``: ``file``, ``header`` text and ``block`` bytes.

    Archives may be compressed as a whole. Uncompressed ones are read in parallel parts. Broken
    records, and bytes between records, are returned as they are, with a null ``header``: no byte
    goes missing unseen, and the sound records after them are read.
    """
    value = F.col("value").cast("binary")
    header = F.substring_index("value", _BREAK, 1)
    cut = spark.read.option("lineSep", START).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block_start"), F.monotonically_increasing_id().alias("piece"), value.alias("bytes"),
        header.alias("header"),
    )
    # Numbers of pieces depend on how the files are split, so all further steps start from one stored reading.
    cut = stored(cut, "archive-pieces")
    closed = F.octet_length("header") < F.octet_length("bytes")
    none = F.lit(-1).cast("long")
    sizes = cut.select(
        "file", F.col("block_start").alias("block"), "piece",
        (F.octet_length("bytes") + len(START)).cast("long").alias("size"),
        F.substring("header", 1, 3).rlike(r"^[0-9]\r\n").cast("int").alias("starts"),
        F.when(closed, (F.octet_length("header") + len(START)).cast("long")).otherwise(none).alias("head"),
        F.coalesce(_header("Content-Length", F.col("header")).try_cast("long"), none).alias("stated"),
    )
    owners = stored(sizes.groupBy("file").applyInArrow(_owners, "piece long, record long, part long, lost boolean"), "archive-records")
    parts = F.count(F.lit(1)).over(Window.partitionBy("record"))
    placed = cut.join(bounded_broadcast(owners.withColumn("parts", parts)), "piece")
    # A record that holds the start of another was cut there and is put together again.
    rest = placed.where("parts > 1").groupBy("record").agg(F.first("file").alias("file"), F.array_sort(F.collect_list(F.struct("part", "bytes"))).alias("all"))
    joined = F.aggregate("all", F.lit(b""), lambda whole, p: F.when(p["part"] == 0, p["bytes"]).otherwise(F.concat(whole, F.lit(START.encode()), p["bytes"])))
    whole = rest.select("file", joined.alias("bytes")).select("file", F.substring_index(F.col("bytes").cast("string"), _BREAK, 1).alias("header"), "bytes")
    records = placed.where("parts = 1 and not lost").select("file", "header", "bytes").unionByName(whole)
    length = _header("Content-Length", F.col("header")).cast("int")
    block = F.substring(F.col("bytes"), F.octet_length("header") + len(_BREAK) + 1, length)
    lost = placed.where("lost").select("file", F.lit(None).cast("string").alias("header"), F.col("bytes").alias("block"))
    # What is left of the version is no part of the header.
    return records.select("file", F.expr("substring(header, 4)").alias("header"), block.alias("block")).unionByName(lost)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages of all archives below ``path``.

    Returns ``page_id``, ``payload`` (null for revisits), ``payload_bytes``, ``payload_digest``
    (base32 SHA-1), ``record_type`` and ``refers_to``. Size and digest are those of the payload
    read, and for revisits those that the record states. Broken records are left out; ``read_archives``
    returns them.
    """
    http = F.substring_index(F.decode("block", "ISO-8859-1"), _BREAK, 1)
    number = lambda name: F.regexp_extract(_header(name, F.col("header")), rf"{URN}(-?\d+)", 1)
    as_id = lambda text: F.when(text != "", text.cast("long"))
    pages = read_archives(spark, path).where("header is not null").select(
        as_id(number("WARC-Record-ID")).alias("page_id"),
        _header("WARC-Type", F.col("header")).alias("record_type"),
        as_id(number("WARC-Refers-To")).alias("refers_to"),
        F.regexp_replace(_header("WARC-Payload-Digest", F.col("header")), "^sha1:", "").alias("stated"),
        http.alias("http"),
        "block",
    )
    response = F.col("record_type") == "response"
    payload = F.when(response, F.substring(F.col("block"), F.length("http") + len(_BREAK) + 1, F.length("block")))
    return pages.withColumn("payload", payload).select(
        "page_id",
        "payload",
        F.coalesce(F.length("payload"), _header("Content-Length", F.col("http"))).cast("long").alias("payload_bytes"),
        F.coalesce(_base32(F.sha1("payload")), "stated").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
