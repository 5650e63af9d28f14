"""Map broadcast aircraft codes to aircraft classes and distress signals."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from skywake.functions import ColumnOrName, as_column

# The type designators of each aircraft class, separated by spaces.
CLASS_CODES = {
    "fighter": "F15 F16 F18 F22 F35",
    "tanker": "K35R KC10 KC135 KC46",
    "transport": """
        A319 A320 A332 AN12 AT72 AT76 B190 B350 B38M B736 B737 B738 B742 B748 B762 BE20 BE9L C130
        C17 C208 C27J C30J C40 C5 C560 C5M CN35 D328 DH8C E135 FA7X FA8X GLF5 IL76 LJ35 PC24 V22
    """,
    "isr": "E2 E3TF E737 MQ9 P8 RC135 U2",
    "helicopter": "A119 A139 A169 AS32 AS65 B212 B429 EC35 EC45 H47 H53S H60 H64 NH90 W3",
    "trainer": "CT4 DA40 F260 G120 HAWK P28A PC21 T38 TEX2",
}
UNKNOWN_CLASS = "unknown"

# The transponder codes for hijacking, radio failure and general emergency.
DISTRESS_SQUAWKS = ("7500", "7600", "7700")


def aircraft_class(
    type_code: ColumnOrName = "type_code", class_codes: Mapping[str, str] = CLASS_CODES
) -> Column:
    """Look up a type code's class by exact match. Unmatched and null codes return "unknown"."""
    code = as_column(type_code)
    cases = [
        F.when(code.isin(codes.split()), name) for name, codes in class_codes.items()
    ]
    return F.coalesce(*cases, F.lit(UNKNOWN_CLASS))


def distress_signal(
    squawk: ColumnOrName = "squawk", emergency: ColumnOrName = "emergency"
) -> Column:
    """Return the distress squawk if there is one, otherwise the declared emergency or null."""
    squawk = as_column(squawk)
    emergency = as_column(emergency)
    has_emergency = ~emergency.isin("", "none")
    return F.when(squawk.isin(*DISTRESS_SQUAWKS), squawk).when(has_emergency, emergency)
