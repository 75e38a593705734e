"""Power-sector reference values shared by the jobs.

These are the fixed business values the cleaning, loading and reporting rules
depend on: the DisCo roster, code maps, validation ranges and seed rows.  They
are plain data so that a user can pass their own versions to the operators.
"""

from __future__ import annotations

# The eleven distribution companies: (stored name, geopolitical region,
# headquarters, states covered as comma-and-blank separated text), in
# dimension key order.
DISCOS: list[tuple[str, str, str, str]] = [
    ("Abuja DisCo", "North Central", "Abuja", "FCT, Niger, Nasarawa, Kogi"),
    ("Benin DisCo", "South South", "Benin City", "Edo, Delta, Ondo"),
    ("Eko DisCo", "South West", "Lagos", "Lagos (South)"),
    ("Enugu DisCo", "South East", "Enugu", "Enugu, Ebonyi, Anambra, Abia"),
    ("Ibadan DisCo", "South West", "Ibadan", "Oyo, Ogun, Osun, Kwara"),
    ("Ikeja DisCo", "South West", "Ikeja", "Lagos (North)"),
    ("Jos DisCo", "North Central", "Jos", "Plateau, Benue, Nassarawa"),
    ("Kaduna DisCo", "North West", "Kaduna", "Kaduna, Kebbi, Sokoto, Zamfara"),
    ("Kano DisCo", "North West", "Kano", "Kano, Jigawa, Katsina"),
    ("Port Harcourt DisCo", "South South", "Port Harcourt", "Rivers, Bayelsa, Akwa Ibom, Cross River"),
    ("Yola DisCo", "North East", "Yola", "Adamawa, Taraba, Borno, Yobe, Gombe"),
]

# Year every DisCo was privatised.
PRIVATISED_YEAR = 2013

# DisCo name -> region, on exact text.
DISCO_REGION: dict[str, str] = {name: region for name, region, _, _ in DISCOS}

# Customer classes: (class name, voltage level, description, typical load kW).
CUSTOMER_CLASSES: list[tuple[str, str, str, float]] = [
    ("Residential_LV", "LV", "Homes", 2.5),
    ("Commercial_LV", "LV", "Shops and offices", 15.0),
    ("Industrial_HV", "HV", "Factories with their own transformer", 500.0),
    ("Special_Load_HV", "HV", "Large single sites such as airports", 200.0),
]

# Customer class -> voltage level, on exact text.
CLASS_VOLTAGE: dict[str, str] = {name: volt for name, volt, _, _ in CUSTOMER_CLASSES}

# Tariff bands: (band name, committed minimum hours, maximum hours, description).
TARIFF_BANDS: list[tuple[str, float, float, str]] = [
    ("Band A", 20.0, 24.0, "Supplied almost all day"),
    ("Band B", 16.0, 20.0, "Supplied most of the day"),
    ("Band C", 12.0, 16.0, "Supplied at least half the day"),
    ("Band D", 8.0, 12.0, "Supplied at least a third of the day"),
    ("Band E", 0.0, 8.0, "No committed supply"),
]

# Right-closed hour bins used to label a return's band: (0,4] Band E, (4,8] Band D,
# (8,12] Band C, (12,16] Band B, (16,24] Band A.  They differ from the band
# dimension's committed hours on purpose: this is how returns are banded.
BAND_EDGES: list[float] = [0.0, 4.0, 8.0, 12.0, 16.0, 24.0]
BAND_LABELS: list[str] = ["Band E", "Band D", "Band C", "Band B", "Band A"]

# Renewable technologies: (type name, category, emission factor kg CO2 per kWh).
RENEWABLE_TYPES: list[tuple[str, str, float]] = [
    ("Solar_PV", "Solar", 0.0),
    ("Small_Hydro", "Hydro", 0.004),
    ("Wind", "Wind", 0.0),
    ("Biomass", "Biomass", 0.23),
]

# Levelised cost estimate, USD per MWh, by technology.
LCOE_USD_MWH: dict[str, float] = {
    "Solar_PV": 45.0,
    "Small_Hydro": 55.0,
    "Wind": 65.0,
    "Biomass": 80.0,
}

# Outage cause -> cause group, on exact text; anything else is OTHER_CAUSE_GROUP.
CAUSE_GROUPS: dict[str, str] = {
    "Conductor Failure": "Technical",
    "Transformer Fault": "Technical",
    "Cable Fault": "Technical",
    "Equipment Overload": "Technical",
    "Substation Tripping": "Technical",
    "Metering Fault": "Technical",
    "Tree Contact": "Environmental",
    "Storm Damage": "Environmental",
    "Vandalism": "Non-Technical",
    "Billing Disconnect": "Non-Technical",
    "Load Shedding (GENCO)": "System",
}
OTHER_CAUSE_GROUP = "Other"

# Inclusive valid ranges of the energy-return measures: column -> (low, high).
CONSUMPTION_RULES: dict[str, tuple[float, float]] = {
    "energy_injected_mwh": (0.0, 200_000.0),
    "energy_billed_mwh": (0.0, 150_000.0),
    "loss_rate_pct": (0.0, 80.0),
    "tariff_rate_ngn_kwh": (1.0, 200.0),
    "hours_of_supply": (0.0, 24.0),
    "collection_efficiency_pct": (0.0, 100.0),
}

# Average monthly grid supply, MWh, used for a renewable return's grid share.
AVG_GRID_MWH_MONTHLY = 3_200_000.0

# Grid emission factor, tonnes CO2 per MWh, used for avoided emissions.
GRID_CO2_T_PER_MWH = 0.43

# Outage durations are capped at this many hours when an end time is derived.
MAX_OUTAGE_HOURS = 72.0

# Hours in an average month, used for monthly renewable yield.
HOURS_PER_MONTH = 730.0

# Linear yearly growth of renewable capacity and output, from the base year.
RENEWABLE_GROWTH_PER_YEAR = 0.08
RENEWABLE_BASE_YEAR = 2019

# Calendar range served by the date dimension, both ends included.
CALENDAR_START = "2019-01-01"
CALENDAR_END = "2024-12-31"

# Text formats of the raw feeds.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Full English month and weekday names (weekday 0 is Monday).
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Length limits (characters) of the consumption and renewable facts' place names.
PLACE_LENGTH_LIMITS: dict[str, int] = {"state": 40, "region": 30}

# Length limits (in characters) of outage fact text columns.
OUTAGE_LENGTH_LIMITS: dict[str, int] = {
    "outage_id": 20,
    "cause_category": 50,
    "cause_grouped": 30,
    "severity": 10,
    "affected_state": 40,
    "fault_location": 120,
}
OUTAGE_NOT_NULL = ["outage_id", "start_datetime"]
