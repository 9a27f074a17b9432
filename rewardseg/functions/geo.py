"""Route distance formulas between two points given in degrees.

Each formula is written once as a SQL expression template over ``lat1, lon1,
lat2, lon2``. The same text becomes a Column expression (so it compiles into
whole-stage code next to the scan) and the body of a temporary SQL function,
which Catalyst inlines like any other expression.

* planar        -- flat-earth approximation used by the savings-per-km metric:
                   111.19 km per degree, longitude shrunk by cos(lat1 / 57.3).
* great_circle  -- the haversine great-circle distance on a 6371 km sphere.
* equatorial    -- equirectangular length scaled by the equatorial radius.
* oblate_scaled -- equatorial length multiplied by a latitude-dependent radius
                   term; a figure in km times km, kept for compatibility.

Only the great-circle distance wraps at longitude 180 and is symmetric; the
others scale longitude by the first latitude only.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Earth radii in km: WGS-84 equatorial (a) and polar (b) axes, and the mean radius.
EQUATORIAL_RADIUS_KM = 6378.137
POLAR_RADIUS_KM = 6356.7523
MEAN_RADIUS_KM = 6371.0
# Flat-earth constants: km per degree and degrees per radian as rounded in the metric.
KM_PER_DEGREE = 111.19
DEGREES_PER_RADIAN_ROUNDED = 57.3


def _square(expr: str) -> str:
    return f"(({expr}) * ({expr}))"


_DLAT_DEG = "({lat2}) - ({lat1})"
_DLON_DEG_SCALED = "(({lon2}) - ({lon1})) * cos(({lat1}) / 57.3D)"
_PLANAR = f"111.19D * sqrt({_square(_DLAT_DEG)} + {_square(_DLON_DEG_SCALED)})"

_DLAT_RAD = "radians({lat2}) - radians({lat1})"
_DLON_RAD = "radians({lon2}) - radians({lon1})"
_HAVERSINE_H = (
    f"({_square('sin((' + _DLAT_RAD + ') / 2)')}"
    f" + cos(radians({{lat1}})) * cos(radians({{lat2}})) * {_square('sin((' + _DLON_RAD + ') / 2)')})"
)
_GREAT_CIRCLE = (
    "2 * 6371.0D * atan2(sqrt(CASE WHEN {h} > 1 THEN 1.0D ELSE {h} END),"
    " sqrt(1 - CASE WHEN {h} > 1 THEN 1.0D ELSE {h} END))"
)

_THETA = f"sqrt({_square(_DLAT_RAD)} + {_square('(' + _DLON_RAD + ') * cos(radians({lat1}))')})"
_EQUATORIAL = "6378.137D * {theta}"
_OBLATE_RADIUS = (
    "sqrt((pow(6378.137D * cos(radians({lat1})), 4) + pow(6356.7523D * sin(radians({lat1})), 4))"
    " / (pow(6378.137D * cos(radians({lat1})), 2) + pow(6356.7523D * sin(radians({lat1})), 2)))"
)
_OBLATE_SCALED = "6378.137D * {theta} * {radius}"


def _template(name: str) -> str:
    if name == "planar":
        return _PLANAR
    if name == "great_circle":
        return _GREAT_CIRCLE.replace("{h}", _HAVERSINE_H)
    if name == "equatorial":
        return _EQUATORIAL.replace("{theta}", _THETA)
    if name == "oblate_scaled":
        return _OBLATE_SCALED.replace("{theta}", _THETA).replace("{radius}", _OBLATE_RADIUS)
    raise ValueError(f"unknown distance formula {name!r}")


FORMULAS = ("planar", "great_circle", "equatorial", "oblate_scaled")


def distance_sql(name: str, lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """The SQL text of formula ``name`` over four SQL expressions."""
    return _template(name).format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2)


def _quoted(column: str | Column) -> str:
    if isinstance(column, Column):
        raise TypeError("pass column names; use distance_sql for expressions")
    return "`" + column.replace("`", "``") + "`"


def distance(name: str, lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Formula ``name`` as a Column over four named double columns, in km (see module)."""
    return F.expr(distance_sql(name, *(_quoted(c) for c in (lat1, lon1, lat2, lon2))))


def planar_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    return distance("planar", lat1, lon1, lat2, lon2)


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    return distance("great_circle", lat1, lon1, lat2, lon2)


def equatorial_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    return distance("equatorial", lat1, lon1, lat2, lon2)


def oblate_scaled(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    return distance("oblate_scaled", lat1, lon1, lat2, lon2)


# SQL names of the registered functions and the formula each one computes.
SQL_FUNCTIONS = {
    "haversine_distance": "planar",
    "haversine_distance_oblate": "oblate_scaled",
    "great_circle_distance": "great_circle",
    "equatorial_distance": "equatorial",
}


def register_distance_functions(spark: SparkSession) -> None:
    """Create temporary SQL functions for the distance formulas.

    ``haversine_distance`` is the planar formula and ``haversine_distance_oblate``
    the oblate-scaled one, as the metric's SQL names them; the great-circle and
    equatorial formulas are registered under their own names. All take
    ``(lat1, lon1, lat2, lon2)`` in degrees and return DOUBLE. They are SQL
    functions, not Python UDFs, so they run inside generated code and may be
    used inside aggregates.
    """
    for sql_name, formula in SQL_FUNCTIONS.items():
        body = distance_sql(formula, "lat1", "lon1", "lat2", "lon2")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {sql_name}"
            "(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE)"
            f" RETURNS DOUBLE RETURN {body}"
        )
