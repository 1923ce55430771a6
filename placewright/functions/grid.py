"""Equirectangular distances and a spatial grid with a consistent cell size in metres at any latitude."""

import math
from dataclasses import dataclass
from typing import NamedTuple

EARTH_RADIUS_M = 6371000
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)

# Pad search boxes by this factor so that rounding error cannot exclude a point on the boundary.
_SAFETY_FACTOR = 1 + 1e-9


class BoundingBox(NamedTuple):
    """A longitude/latitude range with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def holds_point(self) -> str:
        """Return a SQL predicate that checks whether the box contains ``lon`` and ``lat``."""
        return f"lon BETWEEN {self.west}D AND {self.east}D AND lat BETWEEN {self.south}D AND {self.north}D"


def distance_m(
    lon: str, lat: str, to_lon: str, to_lat: str, ref_lat: str | None = None
) -> str:
    """Return SQL for the distance in metres, scaling longitude at ``ref_lat`` (default ``lat``)."""
    dx = f"(radians({to_lon} - {lon}) * cos(radians({ref_lat or lat})))"
    dy = f"radians({to_lat} - {lat})"
    return f"({EARTH_RADIUS_M}D * sqrt({dx} * {dx} + {dy} * {dy}))"


def lat_buffer_degrees(metres: object) -> str:
    """Convert a distance in metres to an upper bound in degrees of latitude."""
    return f"(double({metres}) * {_SAFETY_FACTOR / METRES_PER_DEGREE}D + 1e-12D)"


def lon_buffer_degrees(metres: object, cos_lat: str) -> str:
    """Convert a distance in metres to an upper bound in degrees of longitude, given cos(latitude)."""
    return f"({lat_buffer_degrees(metres)} / greatest({cos_lat}, 1e-30D))"


def clamp(value: str, low: object, high: object) -> str:
    """Clamp a value to the range [``low``, ``high``]."""
    return f"least(greatest({value}, {low}), {high})"


@dataclass(frozen=True)
class Grid:
    """A spatial grid of latitude bands, split into cells at most ``cell_m`` metres high and wide.

    Cells are indexed by ``cell_y`` (the band) and ``cell_x``. Passing ``bits`` subdivides each cell
    into 2**bits by 2**bits subcells; right-shifting a subcell index gives its parent's index.
    Coordinates are clamped to the range [-720, 720] degrees.
    """

    cell_m: float

    @property
    def degrees(self) -> float:
        """The height of a latitude band in degrees."""
        return self.cell_m / METRES_PER_DEGREE

    def cell_y(self, lat: str, bits: int = 0) -> str:
        """Return SQL for the band index of a latitude."""
        return f"floor({clamp(lat, '-720D', '720D')} / {self.degrees}D * {2**bits})"

    def cosine(self, band: str, margin: float) -> str:
        """Return SQL for a bound on |cos(latitude)| within ``margin`` bands of a band's centre.

        A positive margin gives the upper bound and a negative margin gives the lower bound.
        """
        centre_cos = f"abs(cos(radians(({band} + 0.5D) * {self.degrees}D)))"
        return f"({centre_cos} + {math.radians(self.degrees) * margin}D)"

    def cell_x(self, lon: str, band: str, bits: int = 0) -> str:
        """Return SQL for the cell index of a longitude within a band."""
        scaled_lon = f"{clamp(lon, '-720D', '720D')} * {self.cosine(band, 0.5)}"
        return f"floor({scaled_lon} / {self.degrees}D * {2**bits})"
