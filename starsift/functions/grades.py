"""Bucket statistics into the descriptive labels shown in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def skew_label(skewness: Column) -> Column:
    return (
        when(skewness > 1, "Sesgo positivo fuerte")
        .when(skewness > 0.5, "Sesgo positivo moderado")
        .when(skewness < -1, "Sesgo negativo fuerte")
        .when(skewness < -0.5, "Sesgo negativo moderado")
        .otherwise("Distribución aproximadamente simétrica")
    )


def kurtosis_label(kurtosis: Column) -> Column:
    return (
        when(kurtosis > 1, "Alta concentración y posibles colas pesadas")
        .when(kurtosis < -1, "Distribución más plana que una normal")
        .otherwise("Curtosis cercana a una distribución normal")
    )


def correlation_strength(correlation: Column) -> Column:
    magnitude = F.abs(correlation)
    return (
        when(magnitude >= 0.8, "Muy fuerte")
        .when(magnitude >= 0.6, "Fuerte")
        .when(magnitude >= 0.4, "Moderada")
        .when(magnitude >= 0.2, "Débil")
        .otherwise("Muy débil o nula")
    )


def vif_label(vif: Column) -> Column:
    """Label a variance inflation factor. Null indicates a perfect fit and is labelled as high multicollinearity."""
    return (
        when(vif < 5, "Sin multicolinealidad relevante")
        .when(vif < 10, "Multicolinealidad moderada")
        .otherwise("Multicolinealidad alta")
    )


def imbalance_level(ratio: Column) -> Column:
    return (
        when(ratio < 2, "Balance aceptable")
        .when(ratio < 5, "Desbalance moderado")
        .when(ratio < 10, "Desbalance alto")
        .otherwise("Desbalance severo")
    )


def variance_decision(selected: Column) -> Column:
    return when(selected, "Seleccionada").otherwise("Eliminada por baja varianza")
