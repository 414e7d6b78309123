"""Domain constants: the default band limits and the standard category map."""

from __future__ import annotations

# Default upper limits of the passenger bands (yearly passengers). n limits
# give n + 1 bands: Faixa_AvG below the first, Faixa_i from limit i up.
DEFAULT_LIMITS: tuple[float, ...] = (
    5_000, 20_000, 60_000, 200_000, 400_000, 1_000_000, 2_000_000, 5_000_000, 10_000_000, 15_000_000,
)

# The scheme that the default limits are compared with: a higher second limit.
ALTERNATIVE_LIMITS: tuple[float, ...] = tuple(30_000 if limit == 20_000 else limit for limit in DEFAULT_LIMITS)

# Band labels and the label of an airport-year that cannot be banded.
FIRST_BAND = "Faixa_AvG"
BAND_PREFIX = "Faixa_"
UNDEFINED_BAND = "Indefinido"

# Key of the open bucket above the last limit of the fleet-mix view, and the
# factor applied to the last limit when that limit is already larger.
OPEN_BUCKET_KEY = 50_000_000.0
OPEN_BUCKET_FACTOR = 1.05

# Category given to aircraft types missing from the category map.
OTHER_CATEGORY = "Outros"

# Types the fleet analyses leave out.
DROPPED_AIRCRAFT: tuple[str, ...] = ("E110",)

# First year whose yearly passenger figure is the projection on file rather
# than observed traffic; and the incomplete tail of the history.
PROJECTED_FROM_YEAR = 2025
INCOMPLETE_YEAR = 2025
INCOMPLETE_FROM_MONTH = 11

# Standard aircraft size categories in display order (3B comes before 2C),
# each with the type designators it covers.
STANDARD_CATEGORY_MAP: dict[str, tuple[str, ...]] = {
    "1B": ("C208",),
    "2B": ("B190",),
    "3B": ("CRJ2", "E145"),
    "2C": ("ATR",),
    "3C": ("A20N", "A319", "B736", "E295"),
    "3D": ("IL76",),
    "4C": ("A21N", "A320", "A321", "B38M", "B39M", "B722", "B733", "B734", "B737", "B738", "B739",
           "E190", "E195"),
    "4D": ("A30B", "B703", "B753", "B762", "B763", "B764", "L101", "MD11", "T204"),
    "4E": ("A332", "A333", "A339", "A342", "A343", "A345", "A346", "A359", "A35K", "B743", "B744",
           "B772", "B773", "B77L", "B77W", "B788", "B789", "B78X"),
    "4F": ("A124", "A388", "B748"),
}

STANDARD_CATEGORIES: tuple[str, ...] = tuple(STANDARD_CATEGORY_MAP)

# Yes / no values of the presence matrix.
PRESENT = "Sim"
ABSENT = "Não"


def band_label(idx: int) -> str:
    return FIRST_BAND if idx == 0 else f"{BAND_PREFIX}{idx}"


def check_limits(limits) -> tuple[float, ...]:
    values = tuple(float(v) for v in limits)
    if not values:
        raise ValueError("at least one band limit is needed")
    if any(b <= a for a, b in zip(values, values[1:])):
        raise ValueError(f"band limits must increase strictly: {values}")
    if values[0] <= 0:
        raise ValueError("band limits must be positive")
    return values
