"""Airport and aircraft code cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Unicode white space trimmed from both ends of codes: the ASCII controls and
# space, then next line, no-break space, the typographic spaces, the line and
# paragraph separators and the ideographic space.
WHITESPACE = (
    "\t\n\u000b\f\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_code(col: Column | str) -> Column:
    """Trim surrounding white space and upper-case a code; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c, F.lit(WHITESPACE)))


def pair_key(airport: Column | str, aircraft: Column | str) -> Column:
    """Label of an (airport, aircraft) pair, ``AIRPORT-TYPE``; display only."""
    return F.concat_ws("-", F.col(airport) if isinstance(airport, str) else airport,
                       F.col(aircraft) if isinstance(aircraft, str) else aircraft)
