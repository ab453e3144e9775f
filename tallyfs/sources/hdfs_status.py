"""File attributes from the answers of an HDFS name node's REST interface.

``pyarrow.fs`` sees neither owners nor permissions, replication or block sizes of
HDFS files, but the name node's answers to ``GETFILESTATUS`` and ``LISTSTATUS`` hold
them. Fetching and importing are separate steps: whatever collects the answers stores
them as a table of paths and JSON texts, and this module turns that table into status
rows, with Spark's own expressions only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfs.schemas import FILE_STATUS

STATUS = ("struct<pathSuffix: string, type: string, length: bigint, modificationTime: bigint, owner: string, `group`: string,"
          " replication: int, blockSize: bigint, permission: string>")
ANSWER = (f"FileStatus {STATUS}, FileStatuses struct<FileStatus: array<{STATUS}>>,"
          " RemoteException struct<exception: string, message: string>")
RIGHTS = ("---", "--x", "-w-", "-wx", "r--", "r-x", "rw-", "rwx")


class StatusAnswers(NamedTuple):
    """Status rows, and the answers that gave none: path, error and answer."""
    status: DataFrame
    rejected: DataFrame


def permission_text(octal: Column) -> Column:
    """Octal digits such as '644' or '1777' as 'rw-r--r--' or 'rwxrwxrwt'; null for anything else.

    The sticky bit takes the place of the last 'x', or is a capital 'T' where there is none.
    """
    digits = F.lpad(octal, 4, "0")
    place = lambda i: F.element_at(F.array(*map(F.lit, RIGHTS)), F.substring(digits, i, 1).try_cast("int") + 1)
    last = place(4)
    sticky = F.concat(F.substring(last, 1, 2), F.when(last.endswith("x"), "t").otherwise("T"))
    text = F.concat(place(2), place(3), F.when(F.substring(digits, 1, 1).isin("1", "3", "5", "7"), sticky).otherwise(last))
    return F.when(octal.rlike(r"\A[0-7]{1,4}\z"), text)


def parse_status_answers(answers: DataFrame, path: str = "path", answer: str = "answer") -> StatusAnswers:
    """Typed attributes from stored answers (a path and a JSON text each).

    An answer about one path gives one row, and a folder's listing a row for each entry.
    Attributes that an answer leaves out are null. Error answers, and texts that are no
    answer or lack a type, length or readable permission, are rejected with the reason.
    """
    parsed = answers.select(F.col(path).alias("path"), F.col(answer).alias("answer"), F.from_json(F.col(answer), ANSWER).alias("a"))
    found = F.coalesce("a.FileStatuses.FileStatus", F.when(F.col("a.FileStatus").isNotNull(), F.array("a.FileStatus")))
    broken = F.exists(found, lambda s: s.isNull() | s["type"].isNull() | s["length"].isNull() | permission_text(s["permission"]).isNull())
    error = (F.when(F.col("a.RemoteException").isNotNull(), F.concat_ws(": ", "a.RemoteException.exception", "a.RemoteException.message"))
             .when(found.isNull(), "not an answer about a file").when(broken, "incomplete attributes"))
    parsed = parsed.select("path", "answer", found.alias("found"), error.alias("error"))

    below = F.when(F.coalesce(F.col("s.pathSuffix"), F.lit("")) == "", F.col("path")).otherwise(
        F.concat(F.regexp_replace("path", "/$", ""), F.lit("/"), F.col("s.pathSuffix")))
    rows = parsed.filter("error IS NULL").select("path", F.explode("found").alias("s")).select(
        below.alias("path"), "s.length", F.col("s.modificationTime").alias("modification_time"), "s.owner", "s.replication",
        F.col("s.blockSize").alias("block_size"), F.col("s.group").alias("group_name"), permission_text(F.col("s.permission")).alias("permission"))
    return StatusAnswers(rows.select(*FILE_STATUS.names), parsed.filter("error IS NOT NULL").select("path", "error", "answer"))


def import_statuses(answers: DataFrame, folder: str) -> DataFrame:
    """Store the status rows below ``folder``, rejected answers beside them, and return the rows."""
    parsed = parse_status_answers(answers)
    parsed.rejected.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    parsed.status.write.mode("errorifexists").parquet(f"{folder}/status")
    return answers.sparkSession.read.schema(FILE_STATUS).parquet(f"{folder}/status")
