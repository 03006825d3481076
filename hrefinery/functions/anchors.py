"""Extract ``href`` attributes from an HTML page with a single regex pass in the JVM.

The pattern consumes every comment, script, style and tag, so markup embedded in them is never
mistaken for an anchor. Its quantifiers are possessive and unclosed constructs match to the end of the
page, which keeps matching time linear on malformed markup.
"""

import html
import re
import sys
from html.entities import html5

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VALUE = r"""(?:\s*+=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+))?+"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+{_VALUE}"
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_ANCHOR = (
    rf"a(?=[\s/]{_ATTRIBUTES}>)(?:[\s/]++|(href(?=[\s/>=]){_VALUE})|{_ATTRIBUTE})*+"
)
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
# A slash self-closes a tag only directly before ``>`` and outside any value, so ``<script src=lib/>`` stays open.
_NON_SELF_CLOSING_TAG_END = rf"(?:\s++|/(?!>)|{_ATTRIBUTE})*+>"
_RAW_TEXT = [
    rf"{name}(?=[\s/>]){_NON_SELF_CLOSING_TAG_END}.*?(?:</{name}(?=[\s/>])|\z)"
    for name in ("script", "style")
]
_OTHER_TAG = rf"/?[a-z][^\s/>]*+{_ATTRIBUTES}"
_DECLARATION = r"[!?/][^>]*+"
_MARKUP = (
    "(?is)<(?:"
    + "|".join([_ANCHOR, _COMMENT, *_RAW_TEXT, _OTHER_TAG, _DECLARATION])
    + ")"
)
_VALUE_CAPTURE = r"""=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""

_ENTITY = re.compile(
    r"&(#0*(?P<digits>[0-9]{1,8})[0-9]*;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*[;=]?)"
)


def extract_href_attributes(page_html: Column | str) -> Column:
    """Extract the last raw ``href`` attribute of each ``<a>`` start tag, in document order."""
    return F.array_remove(F.regexp_extract_all(page_html, F.lit(_MARKUP), 1), "")


def extract_attribute_value(attribute: Column | str) -> Column:
    """Return an attribute's unquoted value, or ``''`` if it has none."""
    return F.regexp_extract(attribute, _VALUE_CAPTURE, 1)


def decode_attribute_value(value: Column) -> Column:
    """Decode HTML entities in a value. Only the few values containing an ampersand are sent to the Python UDF."""
    return F.coalesce(
        F.arrow_udf(_decode_entities, "string")(F.when(value.contains("&"), value)),
        value,
    )


def _decode_entity(match: re.Match) -> str:
    """Decode one entity. In attributes, names must match in full, so ``?a=1&copy=2&region=3`` is left unchanged."""
    # Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
    name = f"#{match['digits']};" if match["digits"] else match[1]
    return (
        html.unescape(f"&{name}") if name.startswith("#") or name in html5 else match[0]
    )


def _decode_entities(values: pa.Array) -> pa.Array:
    decoded = [
        _ENTITY.sub(_decode_entity, value) for value in values.drop_null().to_pylist()
    ]
    return pc.replace_with_mask(
        values, values.is_valid(), pa.array(decoded, values.type)
    )
