"""Physical formulas of moist air, refrigeration and door airflow as column expressions.

Temperatures in deg C, pressures in Pa, humidity ratio in kg/kg.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reefer.functions.columns import col, safe_div

# Magnus-form saturation pressure constants (Pa, -, deg C).
P_SAT_A, P_SAT_B, P_SAT_C = 610.78, 17.27, 237.3
EPSILON = 0.622                 # molar mass ratio water / dry air
R_DRY = 8.314 / 0.02897         # J/(kg K), dry air
CP_AIR = 1006.0                 # J/(kg K)
KELVIN = 273.15


def p_sat(t) -> Column:
    """Saturation vapour pressure (Pa) at ``t`` deg C."""
    t = col(t)
    return F.lit(P_SAT_A) * F.exp(F.lit(P_SAT_B) * t / (t + F.lit(P_SAT_C)))


def humidity_ratio(p_w, p) -> Column:
    """kg water per kg dry air from vapour pressure and total pressure (Pa)."""
    return F.lit(EPSILON) * safe_div(col(p_w), col(p) - col(p_w))


def rh_from_ratio(w, p, t) -> Column:
    """Relative humidity (0-1, clipped) from humidity ratio, pressure and temperature."""
    p_w = col(w) * col(p) / (F.lit(EPSILON) + col(w))
    rh = safe_div(p_w, p_sat(t))
    return F.when(rh < 0, 0.0).when(rh > 1, 1.0).otherwise(rh)


def air_density(p, w, t) -> Column:
    """Moist-air density (kg/m3) from pressure (Pa), humidity ratio and temperature."""
    return safe_div(col(p), F.lit(R_DRY) * (F.lit(1.0) + F.lit(0.608) * col(w)) * (col(t) + F.lit(KELVIN)))


def latent_heat(t) -> Column:
    """Latent heat of vaporisation (J/kg) at ``t`` deg C."""
    return F.lit(1000.0) * (F.lit(2501.0) - F.lit(2.361) * col(t))


# Compressor model: evaporator 8 K below the room, condenser 12 K above ambient,
# 55 % of the Carnot COP with a floor of 0.5, capacity derated 0.7 % per K above 35 deg C.
EVAP_APPROACH_K, COND_APPROACH_K, CARNOT_EFFICIENCY, MIN_COP = 8.0, 12.0, 0.55, 0.5
DERATE_PER_K, DERATE_REF_C = 0.007, 35.0


def expected_cop(t_room, t_ambient) -> Column:
    te = col(t_room) - EVAP_APPROACH_K + KELVIN
    tc = col(t_ambient) + COND_APPROACH_K + KELVIN
    carnot = F.lit(CARNOT_EFFICIENCY) * te / (tc - te)
    return F.when(te.isNull() | tc.isNull(), F.lit(None).cast("double")).when(
        tc <= te, F.lit(MIN_COP)).otherwise(F.greatest(carnot, F.lit(MIN_COP)))


def derated_capacity(rated_w, t_ambient) -> Column:
    return col(rated_w) * (F.lit(1.0) - F.lit(DERATE_PER_K) * (col(t_ambient) - DERATE_REF_C))
