"""Extract the title, links and plain text from an HTTP payload."""

import codecs
import html
import re
import zlib
from contextlib import suppress

# A payload that decompresses beyond this size is reported as undecodable rather than truncated.
_MAX_INFLATED_BYTES = 1 << 28

# Elements whose content is not rendered, and elements that do not start a new line.
_HIDDEN_TAGS_PATTERN = "script|style|template|noscript|title"
_INLINE_TAG_NAMES = "a abbr b bdi cite code em font i kbd mark q s small span strong sub sup time u var wbr"

# Charsets that browsers decode with a superset encoding, per the WHATWG Encoding Standard.
_BROWSER_CHARSET_ALIASES = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_HIDDEN_TAGS_PATTERN})(?![\w-]){_ATTRIBUTES_PATTERN}>?(.*?)(?:</\1\s*>|\Z)"
    rf"|/?([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_LINK_PATTERN = re.compile(
    r"""(?<![\w-])(href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_INLINE_TAGS = frozenset(_INLINE_TAG_NAMES.split())


def read_page(payload: bytes, content_type: str, codings: str) -> dict | None:
    """Return the `title`, `links` and `text` of an HTML or text payload, or None if undecodable.

    `codings` lists its content and transfer codings in the order in which they were applied.
    """
    try:
        for coding in reversed(codings.lower().replace(",", " ").split()):
            payload = _decode_http_encoding(coding, payload)
    except (ValueError, zlib.error):
        return None
    content = _decode_text(payload, content_type)
    if "html" not in content_type.lower():
        return {"title": None, "links": [], "text": content}
    return _parse_html(content)


def _parse_html(content: str) -> dict:
    title, links, lines = None, [], [[]]
    parts = _MARKUP_PATTERN.split(content)
    for leading_text, hidden_tag, hidden_content, tag, attributes in zip(
        *[iter(parts)] * 5, strict=False
    ):
        lines[-1].append(leading_text)
        if title is None and hidden_tag and hidden_tag.lower() == "title":
            title = " ".join(html.unescape(hidden_content).split())
        if tag and tag.lower() not in _INLINE_TAGS:
            lines.append([])
        for attribute_name, *url_groups in (
            _LINK_PATTERN.findall(attributes) if attributes else ()
        ):
            path = f"{tag.upper()}@/{attribute_name.lower()}"
            links.append({"path": path, "url": html.unescape("".join(url_groups))})
    lines[-1].append(parts[-1])
    text_lines = (" ".join(html.unescape("".join(line)).split()) for line in lines)
    return {"title": title, "links": links, "text": "\n".join(filter(None, text_lines))}


def _decode_http_encoding(coding: str, payload: bytes) -> bytes:
    if coding == "chunked":
        chunks, offset = [], 0
        while (header := _CHUNK_SIZE_PATTERN.match(payload, offset)) and (
            size := int(header[1], 16)
        ):
            offset = min(header.end() + size, len(payload))
            chunks.append(payload[header.end() : offset])
        if header is None:
            raise ValueError("The last chunk is missing.")
        return b"".join(chunks)
    if coding in ("gzip", "x-gzip", "deflate"):
        # Many servers send "deflate" without the zlib header that HTTP requires.
        is_raw_deflate = coding == "deflate" and not _has_compression_header(payload)
        decompressor = zlib.decompressobj(
            -zlib.MAX_WBITS if is_raw_deflate else zlib.MAX_WBITS | 32
        )
        payload = decompressor.decompress(payload, _MAX_INFLATED_BYTES)
        if not decompressor.eof:
            raise ValueError("The compressed stream does not end.")
    elif coding != "identity":
        raise ValueError(f"Unknown coding: {coding}")
    return payload


def _has_compression_header(payload: bytes) -> bool:
    """Return whether the payload starts with a gzip (RFC 1952) or zlib (RFC 1950) header."""
    header = int.from_bytes(payload[:2])
    return header == 0x1F8B or (header & 0x0F00 == 0x0800 and header % 31 == 0)


def _decode_text(payload: bytes, content_type: str) -> str:
    """Decode using, in order of precedence, the BOM, header charset, page charset or UTF-8."""
    if payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return payload.decode("utf-16", "replace")
    # HTML requires the charset declaration to appear within the first 1,024 bytes.
    charset_match = _CHARSET_PATTERN.search(
        content_type.encode()
    ) or _CHARSET_PATTERN.search(payload, 0, 1024)
    if charset_match and not payload.startswith(codecs.BOM_UTF8):
        with suppress(LookupError, UnicodeError):
            codec = codecs.lookup(charset_match[1].decode()).name
            return (
                payload.decode(_BROWSER_CHARSET_ALIASES.get(codec, codec), "replace")
                .encode()
                .decode()
            )
    return payload.decode("utf-8-sig", "replace")
