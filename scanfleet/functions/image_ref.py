"""Image references: short name and tag of strings such as
``registry.example.com:5000/team/app:1.2@sha256:...``.

A well-formed reference is ``[host[:port]/]path[:tag][@digest]``. Its digest is
dropped, and so is the default registry, with the ``library/`` folder that holds the
default registry's own images. Anything else is split at its last colon, unless a
slash follows there. No ``latest`` tag is implied.

A reference is taken apart by its separators, and each part is held against a small
pattern. Text too long for a well-formed reference is never matched at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfleet.functions.expressions import let
from scanfleet.functions.text import trim_space

DEFAULT_HOSTS = ("docker.io", "index.docker.io")
OWN_IMAGES = "library/"
LONGEST_NAME, LONGEST_TAG = 255, 128
DIGEST_SUFFIX = "@sha256:[0-9a-f]{64}$"
#: Longest name, colon and tag, and digest.
LONGEST_REFERENCE = LONGEST_NAME + 1 + LONGEST_TAG + len("@sha256:") + 64

_FOLDER = "^[a-z0-9]++(?:(?:__|[._]|-++)[a-z0-9]++)*+$"
_HOST = "^[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?(?:[.][A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?)*(?::[0-9]+)?$"
_TAG = rf"^\w[\w.-]{{0,{LONGEST_TAG - 1}}}$"


def parse_image_ref(ref: Column) -> Column:
    """STRUCT<image_name STRING, image_tag STRING> of a reference column (null gives '', '')."""
    return let(F.coalesce(trim_space(ref), F.lit("")), lambda text: F.coalesce(_well_formed(text), _any_text(text)))


def _name_and_tag(name: Column, tag: Column) -> Column:
    return F.struct(name.alias("image_name"), tag.alias("image_tag"))


def _any_text(text: Column) -> Column:
    last = F.substring_index(text, ":", -1)
    name = F.substr(text, F.lit(1), F.length(text) - F.length(last) - 1)
    has_tag = text.contains(":") & ~last.contains("/")
    return F.when(has_tag, _name_and_tag(name, last)).otherwise(_name_and_tag(text, F.lit("")))


def _well_formed(text: Column) -> Column:
    """Name and tag, or null unless the text has the strict form."""
    short = F.when(F.length(text) <= LONGEST_REFERENCE, text).otherwise("")

    def split_host(rest: Column) -> Column:
        first = F.substring_index(rest, "/", 1)
        is_host = rest.contains("/") & (first.rlike(r"[.:\p{Lu}]") | (first == "localhost"))
        after_host = F.substr(rest, F.length(first) + 2)
        parts = F.struct(
            F.when(is_host, first).otherwise(DEFAULT_HOSTS[0]).alias("host"),
            F.when(is_host, after_host).otherwise(rest).alias("path"),
        )
        return let(parts, lambda p: judge(p["host"], F.substring_index(p["path"], ":", 1), p["path"]))

    def judge(host: Column, path: Column, tagged: Column) -> Column:
        tag = F.substr(tagged, F.length(path) + 2)
        on_default = host.isin(*DEFAULT_HOSTS)
        implied = F.when(on_default & ~path.contains("/"), len(OWN_IMAGES)).otherwise(0)
        host_length = F.when(on_default, len(DEFAULT_HOSTS[0])).otherwise(F.length(host))
        valid = (
            host.rlike(_HOST)
            & F.forall(F.split(path, "/", -1), lambda folder: folder.rlike(_FOLDER))
            & ((tagged == path) | tag.rlike(_TAG))
            & (host_length + 1 + implied + F.length(path) <= LONGEST_NAME)
        )
        own = path.startswith(OWN_IMAGES) & (F.size(F.split(path, "/")) == 2)
        plain = F.when(own, F.substr(path, F.lit(len(OWN_IMAGES) + 1))).otherwise(path)
        return F.when(valid, _name_and_tag(F.when(on_default, plain).otherwise(F.concat_ws("/", host, path)), tag))

    return let(F.regexp_replace(short, DIGEST_SUFFIX, ""), split_host)


def with_image_ref(df: DataFrame, ref: str, name_out: str, tag_out: str) -> DataFrame:
    """Add the canonical name and tag of the reference column ``ref``."""
    parsed = parse_image_ref(F.col(ref))
    tmp = f"_{name_out}_ref"
    df = df.withColumn(tmp, parsed)
    return df.withColumns({name_out: F.col(tmp)["image_name"], tag_out: F.col(tmp)["image_tag"]}).drop(tmp)
