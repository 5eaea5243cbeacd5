"""Column expressions for whitespace, markup and character references.

Everything here is a plain ``Column`` built from Spark SQL functions, so it runs
inside whole-stage code generation (or as an interpreted lambda for array
work) without leaving the JVM.
"""

from __future__ import annotations

import html.entities
import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.isspace() defines it: ASCII whitespace,
# the separators of category Z (no-break space, U+2000-U+200A, U+3000, ...),
# the information separators U+001C-U+001F and NEL.
UNICODE_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
ASCII_SPACE = r"[ \t\n\r\x{0B}\f]"


def strip_unicode(c: Column) -> Column:
    """Strip Unicode whitespace at both ends (Spark's trim only strips spaces)."""
    return F.regexp_replace(c, rf"\A{UNICODE_SPACE}+|{UNICODE_SPACE}+\z", "")


def strip_ascii(c: Column) -> Column:
    """Strip ASCII whitespace (space, tab, CR, LF, VT, FF) at both ends."""
    return F.regexp_replace(c, rf"\A{ASCII_SPACE}+|{ASCII_SPACE}+\z", "")


# Noise removed before any density or text work, in this order. Each pattern is
# a shortest match, case-insensitive, across lines; an opening without its
# closing is left alone.
NOISE_PATTERNS = (
    r"(?is)<script.*?</script>",
    r"(?is)<style.*?</style>",
    r"(?is)<!--.*?-->",
    r"(?is)<meta.*?>",
    r"(?is)<ins.*?</ins>",
)


def strip_noise(c: Column) -> Column:
    """Remove script, style, comment, meta and ad-slot (``ins``) markup."""
    for pattern in NOISE_PATTERNS:
        c = F.regexp_replace(c, pattern, "")
    return c


def collapse_blank_lines(c: Column) -> Column:
    """Empty lines made only of ASCII whitespace, then squeeze newline runs.

    ``(?md)``: multi-line anchors where only ``\\n`` ends a line, so a ``\\r``
    counts as whitespace on its line rather than as a line end.
    """
    emptied = F.regexp_replace(c, r"(?md)^[ \t\r\f\x{0B}]+$", "")
    return F.regexp_replace(emptied, r"\n+", "\n")


TAG = r"<[^>]+>"


def strip_tags(c: Column) -> Column:
    """Delete every ``<...>`` with nothing in its place, then strip whitespace.
    Character references stay encoded."""
    return strip_unicode(F.regexp_replace(c, TAG, ""))


# An anchor as the line-density scorer counts it: '<a', one character that is
# not 'r' (so '<aside' and '<abbr' open one, a bare '<a>' does not), the rest of
# the tag, then the shortest text up to '</a>'.
LOOSE_ANCHOR = r"(?is)<a[^r][^>]*>(.*?)</a>"


def link_text_length(c: Column) -> Column:
    """Total characters captured inside loose anchors (nested markup included)."""
    return F.length(F.array_join(F.regexp_extract_all(c, F.lit(LOOSE_ANCHOR), 1), ""))


IMAGE_TAG = r"(?is)<img.*?>"
EMBED_TAG = r"(?is)<embed.*?>"
IMAGE_WEIGHT = 50
EMBED_WEIGHT = 1000


def weight_media(c: Column, image: int = IMAGE_WEIGHT, embed: int = EMBED_WEIGHT) -> Column:
    """Scoring copy of markup: each image becomes ``image`` letters, each embed
    ``embed`` letters, so media count as text."""
    with_images = F.regexp_replace(c, IMAGE_TAG, "a" * image)
    return F.regexp_replace(with_images, EMBED_TAG, "a" * embed)


def image_count(c: Column) -> Column:
    return F.regexp_count(c, F.lit(IMAGE_TAG))


def embed_count(c: Column) -> Column:
    """Embeds left once images are replaced (an image tag may swallow one)."""
    return F.regexp_count(F.regexp_replace(c, IMAGE_TAG, "a"), F.lit(EMBED_TAG))


# A tag for visible-text purposes: '<' then a letter, '/', '!' or '?', up to '>'.
MARKUP_TAG = r"<[A-Za-z/!?][^>]*>"

# Character references: decimal, hexadecimal, named (with the semicolon).
_REFERENCE_PIECES = r"&#[0-9]+;|&#[xX][0-9A-Fa-f]+;|&[A-Za-z][A-Za-z0-9]*;|[^&]+|&"


def _named_entity_map() -> Column:
    # The HTML 5 named character references that end in a semicolon, from Python's
    # standard library, as one constant map.
    table = {f"&{name}": text for name, text in html.entities.html5.items() if name.endswith(";")}
    return F.from_json(F.lit(json.dumps(table)), "map<string,string>")


def _codepoint_to_string(code: Column) -> Column:
    """One code point to a one-character string; invalid values give U+FFFD."""
    valid = (code >= 1) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    return F.when(valid, char).otherwise(F.lit("\ufffd"))


def decode_entities(c: Column) -> Column:
    """Decode character references once, left to right: ``&amp;lt;`` gives
    ``&lt;``. Unknown names stay as written. Null stays null."""
    names = _named_entity_map()
    pieces = F.regexp_extract_all(c, F.lit(f"({_REFERENCE_PIECES})"), 1)

    def decode_piece(p: Column) -> Column:
        decimal = F.regexp_extract(p, r"^&#0*([0-9]+);$", 1)
        hexa = F.regexp_extract(p, r"^&#[xX]0*([0-9A-Fa-f]+);$", 1)
        dec_value = F.when(F.length(decimal) > 7, F.lit(-1)).otherwise(decimal.try_cast("int"))
        hex_value = F.when(F.length(hexa) > 6, F.lit(-1)).otherwise(
            F.conv(hexa, 16, 10).try_cast("int"))
        return (
            F.when(decimal != "", _codepoint_to_string(dec_value))
            .when(hexa != "", _codepoint_to_string(hex_value))
            .when(p.startswith("&") & p.endswith(";"), F.coalesce(F.try_element_at(names, p), p))
            .otherwise(p)
        )

    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(pieces, decode_piece), "")
    )


def visible_text(c: Column) -> Column:
    """Text outside tags, scripts and styles removed, references decoded."""
    return decode_entities(F.regexp_replace(strip_noise(c), MARKUP_TAG, ""))


# Block-level tags before which a line break is inserted to reflow one-line pages.
BLOCK_TAGS = (
    "p", "div", "br", "li", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6",
    "table", "tr", "td", "article", "section", "aside", "nav", "header",
    "footer", "form", "blockquote",
)
BLOCK_TAG_START = r"</?(?:" + "|".join(BLOCK_TAGS) + r")(?=[\s/>])"


def reflow(c: Column) -> Column:
    """Insert a newline before every opening or closing block tag that does not
    already follow one; removing the inserted newlines restores the input."""
    return F.regexp_replace(c, r"(?i)(?<!\n)(?=" + BLOCK_TAG_START + ")", "\n")


def text_lines(html: Column) -> Column:
    """The lines of visible text of a page, each block on its own, without white
    space around them and without empty ones."""
    lines = F.split(visible_text(reflow(html)), "\n")
    return F.filter(F.transform(lines, strip_unicode), lambda line: line != "")
