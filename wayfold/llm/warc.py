"""Derivatives of web archives: metadata (WAT) and plain text (WET) records for WARC responses.

Records are taken apart and put together by built-in expressions. Only the payloads of pages visit
Python, to be unpacked and read. Nothing is shuffled.
"""

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    get,
    instr,
    lit,
    lower,
    lpad,
    named_struct,
    nullif,
    regexp_extract,
    regexp_replace,
    sha1,
    split,
    startswith,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    translate,
    trim,
    try_validate_utf8,
    unhex,
    upper,
    when,
)

from wayfold.llm.batches import chunk_texts
from wayfold.llm.web_pages import read_page

_PAGE_TYPE = "struct<title: string, links: array<struct<path: string, url: string>>, text: string>"
_PAGE_ARROW_TYPE = pa.struct(
    {
        "title": "string",
        "links": pa.list_(pa.struct({"path": "string", "url": "string"})),
        "text": "string",
    }
)

# The name space for URLs in RFC 4122, and the Base32 alphabet of RFC 4648.
_URL_NAMESPACE = "6ba7b8119dad11d180b400c04fd430c8"
_BASE32_ALPHABET = string.ascii_uppercase + "234567"


def digest(content: Column) -> Column:
    """The labelled digest that WARC headers use: ``sha1:`` and 32 Base32 digits."""
    digits = string.digits + string.ascii_uppercase[:22]

    def encode(hexadecimal: Column) -> Column:
        groups = [
            conv(substring(hexadecimal, 1 + at, 10), 16, 32) for at in range(0, 40, 10)
        ]
        return translate(
            concat(*[lpad(group, 8, "0") for group in groups]), digits, _BASE32_ALPHABET
        )

    return concat(lit("sha1:"), transform(array(sha1(content)), encode)[0])


def record_id(name: Column) -> Column:
    """A name-based UUID, so that a repeated task gives its records the same ids."""
    hashed = sha1(concat(unhex(lit(_URL_NAMESPACE)), name.cast("binary")))
    variant = translate(substring(hashed, 17, 1), "0123456789abcdef", "89ab" * 4)
    first = regexp_replace(hashed, "(.{8})(.{4}).(.{3}).*", "<urn:uuid:$1-$2-5$3-")
    return concat(
        first, variant, regexp_replace(hashed, ".{17}(.{3})(.{12}).*", "$1-$2>")
    )


def build_warc_record(fields: dict[str, Column], block: Column) -> Column:
    """A whole record with its length and block digest; null if `block` is.

    Null fields are left out, and line breaks inside a field become spaces.
    """
    fields = fields | {
        "WARC-Block-Digest": digest(block),
        "Content-Length": F.length(block),
    }
    lines = [
        concat(lit(f"{name}: "), translate(value.cast("string"), "\r\n", "  "))
        for name, value in fields.items()
    ]
    head = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))
    return concat(head.cast("binary"), block, lit(b"\r\n\r\n"))


def derive_records(records: DataFrame) -> DataFrame:
    """Build the derivatives of the whole WARC records in the binary column `record`.

    Every row is returned, with these columns added:

    - `status`: ``converted``; ``not_text`` or ``undecodable`` for a response that gets metadata
      only; ``not_response`` or ``malformed`` (null, empty or cut short) for a record that gets
      neither derivative.
    - `record_id`, `target_uri`, `payload_digest`: those of the source. A missing id is derived
      from the record's bytes. `digests_match` is false if a digest that it declares is wrong.
    - `plain_text`: the whole visible text, one line per block.
    - `metadata_record`: a record with a JSON envelope of all WARC and HTTP headers in their order,
      the digests, the title and the links.
    - `conversion_record`: a record with the plain text.

    Both derivatives refer to the source's id and keep its URI and date, and the metadata names the
    conversion as concurrent. Repeated records give identical derivatives.
    """
    responses = _parse_pages(_parse_records(records))
    is_response = ~col("status").isin("malformed", "not_response")
    text = col("page.text")
    source_id = col("record_id")

    def own_id(kind: str) -> Column:
        return record_id(concat(lit(f"{kind}:"), source_id))

    def derivative(kind: str, content_type: str, block: str, **more: Column) -> Column:
        fields = {
            "WARC-Type": lit(kind),
            "WARC-Record-ID": own_id(kind),
            "WARC-Refers-To": source_id,
            "WARC-Target-URI": col("target_uri"),
            "WARC-Date": _get_header("warc", "WARC-Date"),
            "WARC-Truncated": _get_header("warc", "WARC-Truncated"),
            "Content-Type": lit(content_type),
        }
        return build_warc_record(fields | more, col(block).cast("binary"))

    concurrent = {"WARC-Concurrent-To": when(text.isNotNull(), own_id("conversion"))}
    blocks = {"envelope": when(is_response, _build_envelope()), "plain_text": text}
    derived = {
        "metadata_record": derivative(
            "metadata", "application/json", "envelope", **concurrent
        ),
        "conversion_record": derivative(
            "conversion", "text/plain; charset=utf-8", "plain_text"
        ),
    }
    added = [
        "status",
        "record_id",
        "target_uri",
        "payload_digest",
        "digests_match",
        "plain_text",
    ]
    kept = [name for name in records.columns if name.lower() not in {*added, *derived}]
    return (
        responses.withColumns(blocks)
        .withColumns(derived)
        .select(*[col("source")[name].alias(name) for name in kept], *added, *derived)
    )


def _parse_records(records: DataFrame) -> DataFrame:
    """Split each record into WARC headers, HTTP headers and payload, and check its digests."""
    length = _get_header("warc", "Content-Length").try_cast("int")
    whole = col("warc_head").startswith("WARC/") & (F.length("block") == length)
    content_type = _get_header("http", "Content-Type")
    status = (
        when(~coalesce(whole, lit(False)), "malformed")
        .when(
            ~lower(_get_header("warc", "WARC-Type")).eqNullSafe("response"),
            "not_response",
        )
        .when(content_type.rlike(r"(?i)^(text/|application/xhtml\+xml)"), "converted")
        .otherwise("not_text")
    )

    def agrees(name: str, computed: str) -> Column:
        declared = _get_header("warc", name)
        comparable = when(declared.rlike("(?i)^sha1:.{32}$"), declared)
        return upper(coalesce(comparable, computed)) == upper(computed)

    source_id = coalesce(
        _get_header("warc", "WARC-Record-ID"), record_id(col("record"))
    )
    http_head = when(
        startswith("block", lit(b"HTTP/")), _extract_header_block("block")
    ).otherwise("")
    return (
        records.select(
            struct("*").alias("source"),
            "record",
            _extract_header_block("record").alias("warc_head"),
        )
        .withColumn("warc", _parse_headers("warc_head"))
        .withColumn("block", substr("record", F.length("warc_head") + 1, length))
        .withColumn("http_head", http_head)
        .withColumn("http", _parse_headers("http_head"))
        .withColumn("payload", substr("block", F.length("http_head") + 1))
        .withColumns(
            {f"{part}_digest": digest(col(part)) for part in ("block", "payload")}
        )
        .withColumns(
            {
                "status": status,
                "record_id": source_id,
                "target_uri": _get_header("warc", "WARC-Target-URI"),
                "digests_match": agrees("WARC-Block-Digest", "block_digest")
                & agrees("WARC-Payload-Digest", "payload_digest"),
            }
        )
    )


def _parse_pages(responses: DataFrame) -> DataFrame:
    def read(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for rows in chunk_texts(columns[0]):
                pages = map(
                    read_page, *(column[rows].to_pylist() for column in columns)
                )
                yield pa.array(pages, _PAGE_ARROW_TYPE)

    readable = col("status") == "converted"
    page = arrow_udf(read, _PAGE_TYPE)(
        when(readable, col("payload")).otherwise(lit(b"")),
        coalesce(_get_header("http", "Content-Type"), lit("")),
        concat_ws(
            ",",
            _get_header("http", "Content-Encoding"),
            _get_header("http", "Transfer-Encoding"),
        ),
    )
    status = when(readable & col("page").isNull(), "undecodable").otherwise(
        col("status")
    )
    return responses.withColumn("page", when(readable, page)).withColumn(
        "status", status
    )


def _build_envelope() -> Column:
    def node(members: dict[str, Column | str]) -> Column:
        return named_struct(
            *[part for name in members for part in (lit(name), members[name])]
        )

    message = {
        name: nullif(
            regexp_extract("http_head", r"^(\S+) +(\d+) *(.*)", group), lit("")
        )
        for group, name in enumerate(("Version", "Status", "Reason"), 1)
    }
    response = {
        "Response-Message": node(message),
        "Headers": "http",
        "Entity-Length": F.length("payload"),
        "Entity-Digest": "payload_digest",
        "HTML-Metadata": node(
            {"Head": node({"Title": "page.title"}), "Links": "page.links"}
        ),
    }
    payload = {
        "Actual-Content-Length": F.length("block"),
        "Block-Digest": "block_digest",
        "HTTP-Response-Metadata": node(response),
    }
    envelope = {"WARC-Header-Metadata": "warc", "Payload-Metadata": node(payload)}
    return to_json(node({"Envelope": node(envelope)}))


def _extract_header_block(message: str) -> Column:
    """The bytes up to and including the first empty line, as one character each."""
    return regexp_extract(decode(message, "ISO-8859-1"), r"(?s)^.*?\n\r?\n", 0)


def _parse_headers(head: str) -> Column:
    """The `name` and `value` of each header, in order; folded lines are joined."""
    text = coalesce(
        try_validate_utf8(F.encode(head, "ISO-8859-1").cast("string")), head
    )
    lines = split(regexp_replace(text, r"\r?\n[ \t]+", " "), r"\r?\n")

    def field(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = substr(line, instr(line, ":") + 1)
        return struct(trim(name).alias("name"), btrim(value, lit(" \t")).alias("value"))

    return transform(
        F.filter(lines, lambda line, at: (at > 0) & line.contains(":")), field
    )


def _get_header(fields: str, name: str) -> Column:
    return get(F.filter(fields, lambda field: lower(field["name"]) == name.lower()), 0)[
        "value"
    ]
