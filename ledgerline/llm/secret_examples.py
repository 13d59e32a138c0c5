"""Labelled findings to train on where nobody has reviewed any.

All of them are invented: made-up credentials and harmless numbers in the places
where such strings stand. What is a secret is known from the place they were
put in, not from any rule of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# {} is the string that the scan finds.
SECRET_PLACES = [
    'password = "{}"', "PASSWORD={}", '"db_password": "{}"', "passwd: {}", "token = '{}'", "api_key: {}", "export ACCESS_TOKEN={}",
    "secret_id: {}", "aws_secret_access_key = {}", "credentials: {}", "My password is {} now.", "The access token {} still works.",
    "Somebody printed the token, it reads {} in full.", "The secret key was {} until May.", "passphrase => '{}'", "client_secret={}&page=2",
]
HARMLESS_PLACES = [
    "Card {} was charged.", "Revision {} fixed it.", "order_id: {}", "Commit {} is fine.", "sha256={}", '"checksum": "{}"', "id = '{}'",
    "Invoice {} is due.", "the rain {} fell on", "Call {} about it.", "see files/{} for more", "build: {}", "After the token change came commit {}.",
    "uuid = {}", "The parcel {} has arrived.", "value = \"{}\"",
]
PATHS = ["src/app/settings.py", "docs/example.md", "mail", "web/2024/page"]


def invented_findings(spark: SparkSession, per_place: int = 60) -> DataFrame:
    """(doc_id, text, source, label): short texts with one string each, as many for every place."""
    places = SECRET_PLACES + HARMLESS_PLACES
    digest = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(digest)), "[+/=]", "7")
    number = F.translate(F.left(digest, F.lit(16)), "abcdef", "294816")
    # Short ones are looked at beside the name of a credential only.
    values = F.array(F.left(digest, F.lit(40)), F.left(digest, F.lit(32)), F.left(mixed, F.lit(24)), mixed, number, digest,
                     F.concat(F.left(mixed, F.lit(20)), F.lit("_"), F.left(digest, F.lit(3))), F.concat(F.lit("sun4"), F.left(mixed, F.lit(6))),
                     F.repeat(F.lit("green hills "), F.length(F.regexp_replace(digest, "[^0-4]", ""))), F.lit("opensesame"))
    of = lambda items, n: F.get(F.array(*map(F.lit, items)), n.cast("int"))
    place, turn = F.col("id") % len(places), F.floor(F.col("id") / len(places))
    return spark.range(per_place * len(places)).select(
        F.col("id").alias("doc_id"), F.replace(of(places, place), F.lit("{}"), F.get(values, (turn % 10).cast("int"))).alias("text"),
        of(PATHS, turn % len(PATHS)).alias("source"), (place < len(SECRET_PLACES)).cast("double").alias("label"))
