"""Default vocabularies used to classify and clean call dimensions.

These values define what the dashboards report, so they are stated here as
plain data. Every operator that uses them accepts an override, so a team can
extend a vocabulary without touching code.
"""

from __future__ import annotations

# Disposition codes (upper case) that count as a successful call outcome.
SUCCESS_CODES = (
    "ALREADY_PAID", "BALANCE_CONFIRMED", "CB", "CLAIM_PAID", "CLBK", "CP",
    "FIELD_PTP", "FPTP", "INTERESTED", "LM", "PAID", "PTP",
)

# Disposition codes (upper case) that count as a failed call outcome.
# "GREETING ONLY" really contains one space.
FAILURE_CODES = (
    "ANNOYED", "DEATH", "DIF", "DISPUTE", "EARLY_DISCONNECT", "FH", "FI",
    "GREETING ONLY", "HANG_UP", "HOSTILE", "INFO_GIVEN_NO_RESPONSE", "JOBLESS",
    "LB", "ME", "MINIMAL_ENGAGEMENT", "NC", "NR", "RTP", "RTPF", "SH", "WN",
)

# The canonical languages that a compound value such as "tamil/english" may
# resolve to through its first token.
CANONICAL_LANGUAGES = (
    "assamese", "bengali", "gujarati", "haryanvi", "hindi", "kannada",
    "malayalam", "marathi", "odia", "punjabi", "tamil", "telugu", "urdu",
)

# Alias (trimmed, lower-cased) -> canonical language name.
LANGUAGE_ALIASES = {
    "hi": "hindi", "hinglish": "hindi", "हिंदी": "hindi", "हिन्दी": "hindi",
    "kannda": "kannada", "kn": "kannada", "ಕನ್ನಡ": "kannada",
    "odisha": "odia", "odiya": "odia", "or": "odia", "oriya": "odia",
    "tamilmad": "tamil", "tamizh": "tamil",
    "te": "telugu", "telegu": "telugu", "telulu": "telugu",
    "తెలుగు": "telugu", "తెలుగులో": "telugu",
    "bilingual": "unknown", "both": "unknown", "inconclusive": "unknown",
    "mixed": "unknown", "multi": "unknown", "multi_language": "unknown",
    "multilingual": "unknown", "multiple": "unknown", "none": "unknown",
    "other": "unknown", "string": "unknown", "unknown": "unknown",
}

# Separators of compound language values, highest priority first.
LANGUAGE_SEPARATORS = ("/", "-", ",", "_", " ")

# Canonical language -> home state, used when a call's state is unknown.
LANGUAGE_STATE = {
    "assamese": "ASSAM", "bengali": "WEST BENGAL", "gujarati": "GUJARAT",
    "kannada": "KARNATAKA", "malayalam": "KERALA", "marathi": "MAHARASHTRA",
    "odia": "ODISHA", "punjabi": "PUNJAB", "tamil": "TAMIL NADU",
    "telugu": "ANDHRA PRADESH",
}

# Canonical language -> home region, used when a call's region is unknown.
LANGUAGE_REGION = {
    "assamese": "EAST", "bengali": "EAST", "odia": "EAST",
    "gujarati": "WEST", "marathi": "WEST",
    "haryanvi": "NORTH", "hindi": "NORTH", "punjabi": "NORTH", "urdu": "NORTH",
    "kannada": "SOUTH", "malayalam": "SOUTH", "tamil": "SOUTH", "telugu": "SOUTH",
}

# Regions a cleaned value may take; anything else becomes UNKNOWN.
REGIONS = ("NORTH", "SOUTH", "EAST", "WEST", "CENTRAL")

# Trimmed region values (case-sensitive) treated as missing.
REGION_JUNK = ("", "**", "***", "50.0")

# Alias (trimmed, lower-cased) -> region.
REGION_ALIASES = {
    "east zone": "EAST",
    "north zone": "NORTH", "north-1": "NORTH", "north-2": "NORTH",
    "south zone": "SOUTH", "south -1(tn+kr)": "SOUTH", "south -2(ap+tln)": "SOUTH",
    "west zone": "WEST",
    "dubai": "UNKNOWN", "india": "UNKNOWN", "uae": "UNKNOWN", "unknown": "UNKNOWN",
}

# Trimmed state values (case-sensitive) treated as missing.
STATE_JUNK = ("", "**", "***")

# Alias (trimmed, lower-cased) -> state: typos, abbreviations and cities.
STATE_ALIASES = {
    "andra": "ANDHRA PRADESH", "andra pradesh": "ANDHRA PRADESH", "ap": "ANDHRA PRADESH",
    "chattisgarh": "CHHATTISGARH", "raipur": "CHHATTISGARH",
    "new delhi": "DELHI", "west delhi": "DELHI",
    "gujrat": "GUJARAT",
    "harayana": "HARYANA", "hisar": "HARYANA",
    "bangalore": "KARNATAKA", "hubli": "KARNATAKA",
    "indore": "MADHYA PRADESH", "madhyapradesh": "MADHYA PRADESH", "mp": "MADHYA PRADESH",
    "kalyan": "MAHARASHTRA", "maharastra": "MAHARASHTRA", "mumbai": "MAHARASHTRA",
    "pune": "MAHARASHTRA",
    "orissa": "ODISHA", "orrisa": "ODISHA",
    "jaipur": "RAJASTHAN",
    "chennai": "TAMIL NADU", "tamilnadu": "TAMIL NADU",
    "up": "UTTAR PRADESH",
    "uttranchal": "UTTARAKHAND",
    "kt": "UNKNOWN", "pch": "UNKNOWN", "unknown": "UNKNOWN",
}

# Trimmed campaign-flag values (case-sensitive) treated as missing.
USE_CASE_JUNK = ("", "**", "***", "2", "abc")

# Alias (trimmed, lower-cased) -> use case.
USE_CASE_ALIASES = {
    "bkt x bot": "BKT X",
    "bucket_x": "BUCKET_X",
    "gen-ai-bot": "GEN AI BOT",
    "pd": "PDM", "pdm": "PDM", "pd gen ai bot": "PDM", "pdm gen ai bot": "PDM",
    "pnpa": "PRE DUE", "pre due": "PRE DUE", "pre-due": "PRE DUE",
    "pre_due": "PRE DUE", "predue": "PRE DUE",
    "unknown": "UNKNOWN",
}

# Tenant keys that are never analysed unless explicitly included.
SYSTEM_TENANTS = ("admin", "local", "config")
