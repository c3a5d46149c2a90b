"""Display names from raw assessor owner names.

Assessor records spell owners as "SURNAME, FIRST M & FIRST2 N". The rules below
turn the first owner into "First Surname". They are fixed rewrite rules: names
they do not fit pass through title-cased, and some misfire on purpose
("ROE & SONS LLC" becomes "Roe"), because existing reports depend on them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgewatch.functions.text import title_case

# A word character in the sense of the rules: any Unicode letter, digit or underscore.
_W = r"[\p{L}\p{N}_]"

# The rewrite rules, in order, as (pattern, replacement). (?d) makes '\n' the
# only line terminator, so '.', '^' and '$' behave as in the original rules.
DROP_CO_OWNERS = (r"(?d)(.+) & .+", "$1")
DROP_SECOND_PERSON = (rf"(?d)({_W}+), ({_W}+ {_W}{{2,}}) ({_W}+), ({_W}+ {_W}{{2,}})", "$1, $2")
SURNAME_LAST = (rf"(?d)^({_W}+), ({_W}+( {_W}{{2,}})?)( [A-Z])?(, JR)?$", "$2 $1")
COMPANY_SUFFIX = (r"(?d) Llc$", " LLC")


def normalize_owner_name(raw: Column) -> Column:
    """Apply the five owner-name rules; null stays null.

    1. drop the text from the last ' & ' on;
    2. drop a second "SURNAME, FIRST MIDDLE" person;
    3. "SURNAME, FIRST [MIDDLE] [I][, JR]" becomes "FIRST [MIDDLE] SURNAME";
    4. title-case every run of letters;
    5. a final ' Llc' becomes ' LLC'.
    """
    step1 = F.regexp_replace(raw, *DROP_CO_OWNERS)
    step2 = F.regexp_replace(step1, *DROP_SECOND_PERSON)
    step3 = F.regexp_replace(step2, *SURNAME_LAST)
    return F.regexp_replace(title_case(step3), *COMPANY_SUFFIX)
