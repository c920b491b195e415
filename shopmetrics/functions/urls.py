"""URL to domain, as the audience model's features see it."""

from pyspark.sql import Column, functions as F

# Runs of "http://", "https://", "httpss://"... collapse into one "http://".
REPEATED_SCHEMES_RE = r"(https*://)+"
# Every character Python's str.isspace() accepts: what str.strip() removes.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
# A '%' that does not start a valid two-digit escape.
STRAY_PERCENT_RE = r"%(?![0-9A-Fa-f]{2})"
# Scheme http or https in any case, then "//" and the authority up to the
# first '/', '?' or '#'; one leading lower-case "www." is left out of group 1.
HTTP_AUTHORITY_RE = r"^[Hh][Tt][Tt][Pp][Ss]?://(?:www\.)?([^/?#]*)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(text) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included (no regex)."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def percent_decode(text) -> Column:
    """Decode valid %XX escapes as UTF-8; broken escapes and '+' stay as they are."""
    t = F.regexp_replace(_col(text), STRAY_PERCENT_RE, "%25")
    return F.try_url_decode(F.replace(t, F.lit("+"), F.lit("%2B")))


def url_domain(url) -> Column:
    """The visited domain of a URL, or null.

    Repeated schemes collapse into one, the text is stripped and
    percent-decoded, the scheme must be http or https (any case), and the
    authority after ``//`` is kept as written (case, port and user info
    included) minus one leading lower-case ``www.``. Empty gives null.

    Every step appears once in the expression tree, which matters inside
    ``transform`` lambdas where Spark does not share repeated sub-expressions.
    """
    u = F.regexp_replace(_col(url), REPEATED_SCHEMES_RE, "http://")
    host = F.regexp_extract(percent_decode(strip_text(u)), HTTP_AUTHORITY_RE, 1)
    return F.regexp_substr(host, F.lit("(?s).+"))


def map_array(arr, fn) -> Column:
    """Apply a column function to every element; a null array stays null."""
    return F.transform(_col(arr), fn)


def visit_domains(visits) -> Column:
    """Domain of every visit URL, in visit order, null where there is none."""
    return map_array(visits, lambda v: url_domain(v["url"]))


def compact(arr) -> Column:
    """Drop null elements; a null array becomes empty."""
    return F.coalesce(F.filter(_col(arr), lambda x: x.isNotNull()), F.array().cast("array<string>"))
