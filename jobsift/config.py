"""Frozen rule settings: vocabularies, title terms, lookup tables and defaults.

Every operator takes these as keyword parameters, so a caller can swap any of
them without touching code.  The values below are the defaults the rules are
defined against; they must stay exactly as written for results to be stable
across runs.
"""

from __future__ import annotations

import datetime as _dt

# The instant every "now" in the rules refers to, unless a caller passes one.
DEFAULT_AS_OF = _dt.datetime(2025, 12, 8, 12, 0, 0)

# Source used where a landing row has a blank source name.
DEFAULT_SOURCE = "board_a"

# Title filter: a kept title has one include word and no exclude word.
TITLE_INCLUDE = ("data", "bi", "analyst", "fabric")
TITLE_EXCLUDE = (
    "trainee", "intern", "apprentice", "asbestos", "cabling", "data protection",
    "desktop support", "data administrator", "it support", "laboratory analyst",
    "lab analyst", "lab technician", "project manager", "qc", "qa", "recruitment",
    "test analyst",
)

# Skill vocabulary by group, in group order.  Spelling and case are kept in the
# output, so "SQL" (a language) and "sql" (a database) are separate skills.
SKILL_GROUPS: dict[str, tuple[str, ...]] = {
    "programming_languages": ("python", "java", "r", "scala", "SQL"),
    "databases": (
        "sql", "mysql", "postgresql", "postgres", "mongodb", "oracle", "sql server",
        "dynamodb", "Parquet", "snowflake", "bigquery",
    ),
    "cloud_devops": (
        "aws", "azure", "gcp", "google cloud", "Data Factory", "Synapse", "terraform",
        "ansible", "jenkins", "gitlab", "S3", "Glue", "Lambda", "Redshift", "Athena",
        "Fabric",
    ),
    "data_ml": (
        "apache spark", "dbt", "tensorflow", "pytorch", "scikit-learn", "pandas",
        "numpy", "matplotlib", "jupyter", "spark", "hadoop", "kafka", "airflow",
        "databricks", "mlflow",
    ),
    "bi_analytics": ("tableau", "power bi", "looker", "qlik", "excel"),
    "other_tools": (
        "gi hub", "jira", "git", "bash", "powershell", "vim", "ci/cd", "intellij",
        "selenium", "cypress", "jest", "pytest", "junit", "postman",
    ),
}

# Alternative spellings and the canonical name a matched term is reported as.
SKILL_ALIASES: dict[str, str] = {
    "powerbi": "power bi",
    "power-bi": "power bi",
    "ms power bi": "power bi",
    "microsoft power bi": "power bi",
    "postgres": "postgresql",
    "postgre": "postgresql",
    "k8s": "kubernetes",
    "k8": "kubernetes",
    "js": "javascript",
    "java script": "javascript",
    "ci cd": "ci/cd",
    "cicd": "ci/cd",
    "continuous integration": "ci/cd",
    "continuous deployment": "ci/cd",
    "data-science": "data science",
    "datascience": "data science",
    "data-analysis": "data analysis",
    "dataanalysis": "data analysis",
}

# Vocabulary terms shorter than this are never searched for.
MIN_SKILL_TERM_LENGTH = 3

# Role categories, tried in this order on the title.
ROLE_CATEGORIES: dict[str, tuple[str, ...]] = {
    "Engineering": ("engineer", "engineering", "developer", "devops", "infrastructure", "platform"),
    "Analyst": ("analyst", "analytics", "business intelligence", "bi", "data analyst"),
    "Scientist": ("scientist", "research", "machine learning", "ml engineer"),
    "Architect": ("architect", "architecture"),
}

# Multipliers that turn a pay period into an annual amount; any other period,
# monthly included, is taken as it is.
ANNUAL_FACTORS: dict[str, int] = {"per week": 52, "per day": 260, "per hour": 1950}

# Location words that mean the job is not tied to one place.
REMOTE_LOCATION_WORDS = ("REMOTE", "WORK FROM HOME", "WFH", "HYBRID", "FLEXIBLE")
REMOTE_LOCATION_LABEL = "Remote/Flexible"

# UK postcode area or district prefix to town, 170 entries.  Birmingham's
# districts B1 to B49 are listed by rule; every other prefix is given as text.
POSTCODE_TOWNS: dict[str, str] = {
    "AL": "Aldershot",
    **{f"B{n}": "Birmingham" for n in range(1, 50)},
    "BA": "Bath", "BB": "Blackburn", "BD": "Bradford", "BH": "Bournemouth", "BL": "Bolton",
    "BN": "Brighton", "BR": "Bromley", "BS": "Bristol", "BT": "Belfast",
    "CA": "Carlisle", "CB": "Cambridge", "CF": "Cardiff", "CH": "Chester", "CM": "Chelmsford",
    "CO": "Colchester", "CR": "Croydon", "CT": "Canterbury", "CV": "Coventry", "CW": "Crewe",
    "DA": "Dartford", "DD": "Dundee", "DE": "Derby", "DG": "Dumfries", "DH": "Sunderland",
    "DL": "Darlington", "DN": "Doncaster", "DT": "Dorchester", "DY": "Dudley",
    "E": "London", "EC": "London", "ED": "Edinburgh", "EH": "Edinburgh", "EN": "Enfield",
    "EX": "Exeter",
    "FK": "Falkirk", "FY": "Fylde",
    "G": "Glasgow", "GL": "Gloucester", "GU": "Guildford",
    "HA": "Harrow", "HD": "Huddersfield", "HG": "Harrogate", "HP": "Hemel Hempstead",
    "HR": "Hereford", "HS": "Hebrides", "HU": "Hull", "HX": "Halifax",
    "IG": "Ilford", "IP": "Ipswich", "IV": "Inverness",
    "JE": "Jersey",
    "KA": "Kilmarnock", "KT": "Kingston", "KY": "Kirkcaldy",
    "L": "Liverpool", "LA": "Lancaster", "LD": "Llandrindod Wells", "LE": "Leicester",
    "LN": "Lincoln", "LS": "Leeds", "LU": "Luton",
    "M": "Manchester", "ME": "Medway", "MK": "Milton Keynes", "ML": "Motherwell",
    "N": "London", "NE": "Newcastle", "NG": "Nottingham", "NN": "Northampton", "NP": "Newport",
    "NR": "Norwich", "NW": "London",
    "OL": "Oldham", "OX": "Oxford",
    "PA": "Paisley", "PE": "Peterborough", "PH": "Perth", "PL": "Plymouth", "PN": "Penrith",
    "PO": "Portsmouth", "PR": "Preston",
    "RG": "Reading", "RH": "Redhill", "RM": "Romford",
    "S": "Sheffield", "SA": "Swansea", "SE": "London", "SG": "Stevenage", "SK": "Stockport",
    "SL": "Slough", "SM": "Sutton", "SN": "Swindon", "SO": "Southampton", "SP": "Salisbury",
    "SR": "Sunderland", "SS": "Southend", "ST": "Stoke-on-Trent", "SW": "London",
    "SY": "Shrewsbury",
    "TA": "Taunton", "TD": "Galashiels", "TF": "Telford", "TN": "Tonbridge", "TR": "Truro",
    "TS": "Middlesbrough", "TW": "Twickenham", "TY": "Tywyn",
    "UB": "Uxbridge", "UL": "Ullapool",
    "W": "London", "WA": "Warrington", "WC": "London", "WD": "Watford", "WF": "Wakefield",
    "WN": "Wigan", "WR": "Worcester", "WS": "Walsall", "WV": "Wolverhampton",
    "YO": "York",
    "ZE": "Shetland",
}

# Age bands of a posting in days open: (key, label, min_days, max_days).
AGE_BANDS = (
    (1, "0–3 days", 0, 3),
    (2, "4–7 days", 4, 7),
    (3, "8–14 days", 8, 14),
    (4, "15–30 days", 15, 30),
    (5, "31+ days", 31, 9999),
)

# Demand bands by application count: (key, min_val, max_val, band_key, band_label).
DEMAND_BANDS = (
    (1, 0, 12, "0-12", "Very Low"),
    (2, 13, 24, "13-24", "Low"),
    (3, 25, 41, "25-41", "Moderate"),
    (4, 42, 77, "42-77", "High"),
    (5, 78, None, "78+", "Very High"),
)

# Salary bands are this wide and start no higher than the cap.
SALARY_BAND_WIDTH = 10000
SALARY_BAND_CAP = 540000

# Description lengths that betray a cut-off feed, and the share of postings at
# one of them that counts as a truncation risk.
TRUNCATION_LENGTHS = (450, 453, 500, 1000, 2000, 3000, 5000)
TRUNCATION_RISK_SHARE = 0.05
STUB_LENGTH = 453
ENRICHED_MIN_LENGTH = 450

# Fixed negative examples for the title classifier (one title appears twice).
NEGATIVE_TITLES = (
    "Accountant", "Management Accountant", "Financial Accountant",
    "Account Manager", "Account Executive", "Account Handler",
    "Fabric Technician", "Fabric Engineer", "Fabric Supervisor",
    "Billing Assistant", "Billing Manager", "Billing Clerk",
    "Administrator", "Office Administrator", "System Administrator",
    "Receptionist", "HR Administrator", "Finance Administrator",
    "Sales Executive", "Business Development Manager", "Sales Manager",
    "Trainee Accountant", "Junior Accountant", "Accounts Assistant",
    "Fabric Maintenance Engineer", "Building Maintenance Engineer",
    "Fabric Cutter", "Fabric Supervisor", "Warehouse Manager",
)

# Title model settings.
TFIDF_MAX_FEATURES = 500
TFIDF_MAX_DF = 0.9
NB_SMOOTHING = 0.1
DEFAULT_THRESHOLD = 0.5
INGEST_THRESHOLD = 0.7
# Titles labelled from here on judge a retrained title model; earlier ones train it.
RETRAIN_CUTOFF = _dt.datetime(2025, 11, 1)

# English stop words removed from titles before n-grams are formed: the
# 318-word list of the scikit-learn text vectorizers, alphabetically.
ENGLISH_STOP_WORDS = frozenset("""
a about above across after afterwards again against all almost alone along already also
although always am among amongst amoungst amount an and another any anyhow anyone anything
anyway anywhere are around as at back be became because become becomes becoming been before
beforehand behind being below beside besides between beyond bill both bottom but by call can
cannot cant co con could couldnt cry de describe detail do done down due during each eg eight
either eleven else elsewhere empty enough etc even ever every everyone everything everywhere
except few fifteen fifty fill find fire first five for former formerly forty found four from
front full further get give go had has hasnt have he hence her here hereafter hereby herein
hereupon hers herself him himself his how however hundred i ie if in inc indeed interest into
is it its itself keep last latter latterly least less ltd made many may me meanwhile might mill
mine more moreover most mostly move much must my myself name namely neither never nevertheless
next nine no nobody none noone nor not nothing now nowhere of off often on once one only onto
or other others otherwise our ours ourselves out over own part per perhaps please put rather re
same see seem seemed seeming seems serious several she should show side since sincere six sixty
so some somehow someone something sometime sometimes somewhere still such system take ten than
that the their them themselves then thence there thereafter thereby therefore therein thereupon
these they thick thin third this those though three through throughout thru thus to together
too top toward towards twelve twenty two un under until up upon us very via was we well were
what whatever when whence whenever where whereafter whereas whereby wherein whereupon wherever
whether which while whither who whoever whole whom whose why will with within without would
yet you your yours yourself yourselves
""".split())

# Data-quality report settings.
DUPLICATE_WORST_KEYS = 3
TOP_TRUNCATION_LENGTHS = 10
TRUNCATION_MIN_POSTINGS = 5
TOP_EMPLOYERS = 10
APPROX_DISTINCT_RSD = 0.02
