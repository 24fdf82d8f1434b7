"""Thresholds and lookup data of the fleet fuel-tax audit.

Everything that decides a result lives here, in one frozen object, so a job
can be rerun with other bounds or lists without touching operator code.
The lists are ordered: matching takes the first entry that applies.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Jurisdiction codes the audit accepts as known; anything else is flagged.
KNOWN_JURISDICTIONS = ("AB", "ON", "MB", "SK", "BC", "QC", "NB", "NS", "PE", "NL")

# Province codes searched for in a trip's place text, in this order.
# PE and NL are deliberately absent: those provinces are found by city only.
TRIP_PLACE_CODES = ("AB", "BC", "ON", "MB", "QC", "SK", "NS", "NB")

# Ordered gazetteer of trip places: (city, province). The first city whose
# name the place text contains wins, so the order matters.
GAZETTEER = (
    ("Edmonton", "AB"), ("Calgary", "AB"), ("Red Deer", "AB"), ("Lethbridge", "AB"),
    ("Medicine Hat", "AB"), ("Fort McMurray", "AB"),
    ("Vancouver", "BC"), ("Kelowna", "BC"), ("Langley", "BC"), ("Burnaby", "BC"),
    ("Surrey", "BC"), ("Victoria", "BC"), ("Prince George", "BC"),
    ("Winnipeg", "MB"), ("Brandon", "MB"), ("Thompson", "MB"), ("Portage la Prairie", "MB"),
    ("Toronto", "ON"), ("Ottawa", "ON"), ("Barrie", "ON"), ("Kingston", "ON"),
    ("Sudbury", "ON"), ("Thunder Bay", "ON"), ("Willowdale", "ON"), ("Caledon", "ON"),
    ("Regina", "SK"), ("Saskatoon", "SK"), ("Prince Albert", "SK"), ("Moose Jaw", "SK"),
    ("Swift Current", "SK"),
    ("Montreal", "QC"), ("Quebec City", "QC"), ("Laval", "QC"), ("Gatineau", "QC"),
    ("St. Johns", "NL"), ("Mount Pearl", "NL"),
    ("Fredericton", "NB"), ("Saint John", "NB"), ("Moncton", "NB"),
    ("Halifax", "NS"), ("Sydney", "NS"), ("Truro", "NS"),
    ("Charlottetown", "PE"), ("Summerside", "PE"),
)

# Province names looked for in an upper-cased station address, in this order,
# with the code each one stands for.
PROVINCE_NAMES = (
    ("ALBERTA", "AB"), ("ONTARIO", "ON"), ("MANITOBA", "MB"), ("SASKATCHEWAN", "SK"),
    ("BRITISH COLUMBIA", "BC"), ("QUEBEC", "QC"), ("NEW BRUNSWICK", "NB"),
    ("NOVA SCOTIA", "NS"), ("PRINCE EDWARD ISLAND", "PE"), ("NEWFOUNDLAND", "NL"),
)

# The five questions asked of every receipt image: (question text, alias).
RECEIPT_QUESTIONS = (
    ("What is the total price?", "TOTAL_PRICE"),
    ("What is the fuel type (Diesel or Gasoline)?", "FUEL_TYPE"),
    ("How many liters or gallons were purchased?", "VOLUME"),
    ("What is the date of purchase?", "DATE"),
    ("What is the station address or province?", "LOCATION"),
)

# Receipt answer alias -> raw purchases column.
RECEIPT_FIELDS = (
    ("DATE", "raw_date"),
    ("FUEL_TYPE", "raw_fuel_type"),
    ("VOLUME", "raw_volume"),
    ("TOTAL_PRICE", "raw_price"),
    ("LOCATION", "raw_location"),
)

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# Unit conversions used by the audit: kilometres to miles, litres to US gallons.
KM_TO_MILES = 0.621371
LITRES_TO_US_GALLONS = 0.264172

# The five anomaly flags of an audit row, in output order.
ANOMALY_FLAGS = (
    "anomaly_unreasonable_mpg",
    "anomaly_missing_fuel",
    "anomaly_logical_mismatch",
    "anomaly_unknown_jurisdiction",
    "anomaly_gap_miles",
)


@dataclass(frozen=True)
class AuditConfig:
    """Options of one audit run.

    match: 'any_date' pairs every driving day with every fuelling day of the
        same vehicle and jurisdiction; 'day' also requires the same date.
    odometer: 'leg' checks gaps along jurisdiction legs; 'trip' checks them
        between whole trips, so a trip's own legs never count as a gap.
    """

    known_jurisdictions: tuple[str, ...] = KNOWN_JURISDICTIONS
    gap_tolerance: float = 1.0
    mpg_low: float = 5.0
    mpg_high: float = 10.0
    km_to_miles: float = KM_TO_MILES
    litres_to_gallons: float = LITRES_TO_US_GALLONS
    match: str = "any_date"
    odometer: str = "leg"
    flags: tuple[str, ...] = field(default=ANOMALY_FLAGS)
    # A (vehicle, jurisdiction) whose day groups pair into more rows than
    # this is joined in ``hot_salts`` pieces; 0 turns the split off.
    hot_pairs: int = 1_000_000
    hot_salts: int = 16

    def __post_init__(self):
        if self.match not in ("any_date", "day"):
            raise ValueError(f"match must be 'any_date' or 'day', not {self.match!r}")
        if self.odometer not in ("leg", "trip"):
            raise ValueError(f"odometer must be 'leg' or 'trip', not {self.odometer!r}")


DEFAULT_AUDIT = AuditConfig()
