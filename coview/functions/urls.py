"""URL parsing for the page-view log, as built-in column expressions.

URL shapes on the site:

* compare page  ``HOST/<slug>/<product id>/so-sanh.htm``
* click-out     ``HOST/<slug>/<product id>/direct.htm``
* site search   ``HOST/s/<term>.htm``, ``HOST/s/cat-<n>/<term>.htm``, ``.../page-<n>.htm``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coview.functions.ids import strict_long

COMPARE_SUFFIX = "so-sanh.htm"
CLICK_SUFFIX = "direct.htm"

# A product view: the URI ends with '/<digits>/so-sanh.htm', literally.
COMPARE_ID_PATTERN = r"/([0-9]+)/so-sanh\.htm\z"
# The loose whole-URI form used for tagging, where '.' is any character, so
# 'so-sanhXhtm' also matches and the last '/<digits>/' segment wins.
COMPARE_TAG_PATTERN = r"(?s)\A.*/([0-9]+)/so-sanh.htm\z"
# A click-out to a merchant: '/<digits>/direct.htm' at the end.
CLICK_ID_PATTERN = r"/([0-9]+)/direct\.htm\z"
# A site-search page: the whole URI is '.../s/<body>.htm'; the last '/s/' wins.
SEARCH_PATTERN = r"(?s)\A.*/s/(.*)[.]htm\z"
# One leading category segment of a search body: 'cat-', optional digits, '/'.
SEARCH_CATEGORY_PATTERN = r"\Acat-[0-9]*/"


def compare_item_id(uri: Column) -> Column:
    """Product id of a compare-page URI as BIGINT; NULL if not one or out of range."""
    return F.nullif(F.regexp_extract(uri, COMPARE_ID_PATTERN, 1), F.lit("")).try_cast("bigint")


def compare_item_key(uri: Column) -> Column:
    """Product id text of a compare-page URI (loose whole-URI match), else NULL.

    Leading zeros and ids too long for a BIGINT are kept as written.
    """
    return F.when(uri.rlike(COMPARE_TAG_PATTERN), F.regexp_extract(uri, COMPARE_TAG_PATTERN, 1))


def trim_trailing_slashes(uri: Column) -> Column:
    return F.regexp_replace(uri, r"/+\z", "")


def click_product_key(uri: Column) -> Column:
    """Product key text of a click-out URI, else NULL.

    After trailing '/' characters are removed the URI must end with
    'direct.htm' (case-sensitive); the key is the second-to-last
    '/'-separated segment, unparsed and possibly empty.  A URI with no '/'
    has no such segment.
    """
    trimmed = trim_trailing_slashes(uri)
    key = F.substring_index(F.substring_index(trimmed, "/", -2), "/", 1)
    return F.when(trimmed.endswith(CLICK_SUFFIX) & (F.instr(trimmed, "/") > 0), key)


def click_item_id(uri: Column) -> Column:
    """Product id of a click-out URI ending in '/<digits>/direct.htm' (trailing '/' ignored)."""
    trimmed = trim_trailing_slashes(uri)
    return F.nullif(F.regexp_extract(trimmed, CLICK_ID_PATTERN, 1), F.lit("")).try_cast("bigint")


def is_search_uri(uri: Column) -> Column:
    return F.coalesce(uri.rlike(SEARCH_PATTERN), F.lit(False))


def search_term(uri: Column) -> Column:
    """Search term of a site-search URI, else NULL.

    The body after the last '/s/' loses one leading 'cat-<digits>/' segment,
    is cut at the first remaining '/', and is lower-cased.  '+' and '%xx' are
    not decoded; an empty term is a valid term, not NULL.
    """
    body = F.regexp_extract(uri, SEARCH_PATTERN, 1)
    body = F.regexp_replace(body, SEARCH_CATEGORY_PATTERN, "")
    return F.when(is_search_uri(uri), F.lower(F.substring_index(body, "/", 1)))


def search_form(keyword: Column) -> Column:
    """How a typed keyword appears as a search term: spaces become '+', lower case."""
    return F.lower(F.replace(keyword, F.lit(" "), F.lit("+")))


def user_key(user_text: Column) -> Column:
    """Numeric visitor id, or NULL for anonymous and junk ids."""
    return strict_long(user_text)
