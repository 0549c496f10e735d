"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each statement reads the raw tables registered as views under their own
names (``cartera_mes``, ``cartera_a_calificar``, ``predicciones``) and
computes one query's result independently of the Spark code, so tests can
compare the two.  Queries whose result depends on a fitted model or on an
approximation have no statement here.
"""

from __future__ import annotations

PANEL_COLUMNS = [
    "identificacion", "mes", "tipo_documento", "genero", "rango_edad_probable", "departamento", "banco",
    "saldo_capital", "dias_mora", "antiguedad_deuda", "meses_desde_ultimo_pago", "pago_mes_anterior",
    "sin_pago_previo", "contacto_mes_actual", "contacto_mes_anterior", "contacto_ultimos_6meses",
    "duracion_llamadas_ultimos_6meses", "pago", "fecha_carga",
]
_DOUBLES = ["saldo_capital", "meses_desde_ultimo_pago", "duracion_llamadas_ultimos_6meses"]
_NUMERIC = [
    "identificacion", "saldo_capital", "dias_mora", "meses_desde_ultimo_pago", "pago_mes_anterior",
    "sin_pago_previo", "contacto_mes_actual", "contacto_mes_anterior", "contacto_ultimos_6meses",
    "duracion_llamadas_ultimos_6meses", "pago",
]
_TEXT = ["mes", "tipo_documento", "genero", "rango_edad_probable", "departamento", "banco", "antiguedad_deuda"]

_MONTH = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-(0?[1-9]|1[0-2])') THEN "
    "make_date(CAST(split_part({c}, '-', 1) AS INTEGER), CAST(split_part({c}, '-', 2) AS INTEGER), 1) END"
)
BLANKS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)"
GENDER = (
    "CASE WHEN upper(trim({c}, " + BLANKS + ")) IN ('HOMBRE', 'H', 'MASCULINO', 'M') THEN 'M' "
    "WHEN upper(trim({c}, " + BLANKS + ")) IN ('MUJER', 'FEMENINO', 'F') THEN 'F' ELSE 'sin_info' END"
)
_DEBT_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
    "WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"
)
BALANCE_BAND = """
    CASE WHEN saldo_capital > 0 AND saldo_capital <= 500000 THEN 'bajo'
    WHEN saldo_capital > 500000 AND saldo_capital <= 2000000 THEN 'medio'
    WHEN saldo_capital > 2000000 AND saldo_capital <= 10000000 THEN 'alto'
    WHEN saldo_capital > 10000000 THEN 'muy_alto' END"""
ARREARS_BAND = """
    CASE WHEN dias_mora > -1 AND dias_mora <= 0 THEN 'al_dia'
    WHEN dias_mora > 0 AND dias_mora <= 30 THEN 'mora_leve'
    WHEN dias_mora > 30 AND dias_mora <= 90 THEN 'mora_grave'
    WHEN dias_mora > 90 THEN 'critico' END"""
_AS_OF = "DATE '2026-01-01'"


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in _DOUBLES else c


_OTHER = [c for c in PANEL_COLUMNS if c not in ("identificacion", "mes", "fecha_carga")]

VALID_CTE = f"""
valid AS (
  SELECT identificacion, {_MONTH.format(c='mes')} AS mes,
         {', '.join(_nan(c) + ' AS ' + c for c in PANEL_COLUMNS if c not in ('identificacion', 'mes'))}
  FROM cartera_mes
  WHERE identificacion <> 9999999999 AND {_MONTH.format(c='mes')} IS NOT NULL)"""

CURATED_CTE = f"""{VALID_CTE},
curated AS (
  SELECT {', '.join(PANEL_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY identificacion, mes
      ORDER BY fecha_carga DESC NULLS LAST, {', '.join(c + ' ASC NULLS FIRST' for c in _OTHER)}) AS rn
    FROM valid) WHERE rn = 1)"""

ROW_FEATURES_CTE = f"""
rowf AS (
  SELECT *,
    CAST(CASE WHEN date_diff('day', debt_date, {_AS_OF}) < 0 THEN 0
         ELSE date_diff('day', debt_date, {_AS_OF}) END AS INTEGER) AS antiguedad_deuda_dias
  FROM (SELECT *, {_DEBT_DATE.format(c='antiguedad_deuda')} AS debt_date FROM curated)),
rowf2 AS (
  SELECT identificacion, mes,
    coalesce(tipo_documento, 'sin_info') AS tipo_documento,
    {GENDER.format(c='genero')} AS genero,
    coalesce(rango_edad_probable, 'sin_info') AS rango_edad_probable,
    coalesce(departamento, 'sin_info') AS departamento,
    coalesce(banco, 'sin_info') AS banco,
    saldo_capital, dias_mora,
    coalesce(meses_desde_ultimo_pago, -1.0) AS meses_desde_ultimo_pago,
    pago_mes_anterior, sin_pago_previo, contacto_mes_actual, contacto_mes_anterior, contacto_ultimos_6meses,
    duracion_llamadas_ultimos_6meses, pago, fecha_carga, antiguedad_deuda_dias,
    CAST(meses_desde_ultimo_pago IS NULL AS INTEGER) AS sin_historial_pago,
    CAST(debt_date IS NULL AS INTEGER) AS sin_antiguedad_conocida,
    CASE WHEN saldo_capital + 1 <> 0 THEN CAST(dias_mora AS DOUBLE) / (saldo_capital + 1) END AS ratio_mora_saldo,
    CAST(contacto_mes_actual + contacto_mes_anterior + contacto_ultimos_6meses AS INTEGER) AS contacto_total,
    CASE WHEN pago_mes_anterior = 1 OR sin_pago_previo = 0 THEN 1 ELSE 0 END AS pago_reciente,
    saldo_capital * CAST(dias_mora AS DOUBLE) AS saldo_x_mora,
    {BALANCE_BAND} AS saldo_capital_rango,
    {ARREARS_BAND} AS dias_mora_categoria,
    CASE WHEN antiguedad_deuda_dias >= 0 AND antiguedad_deuda_dias <= 30 THEN '0-30d'
         WHEN antiguedad_deuda_dias > 30 AND antiguedad_deuda_dias <= 90 THEN '31-90d'
         WHEN antiguedad_deuda_dias > 90 AND antiguedad_deuda_dias <= 180 THEN '91-180d'
         WHEN antiguedad_deuda_dias > 180 AND antiguedad_deuda_dias <= 365 THEN '181-365d'
         WHEN antiguedad_deuda_dias > 365 AND antiguedad_deuda_dias <= 730 THEN '1-2a'
         WHEN antiguedad_deuda_dias > 730 AND antiguedad_deuda_dias <= 1500 THEN '2-4a'
         WHEN antiguedad_deuda_dias > 1500 THEN '4a+' END AS antiguedad_deuda_rango,
    CAST(month(mes) AS INTEGER) AS mes_numero,
    CAST(quarter(mes) AS INTEGER) AS trimestre,
    CASE WHEN month(mes) IN (8, 9, 10) THEN 1 ELSE 0 END AS es_mes_alto,
    CASE WHEN month(mes) IN (11, 12) THEN 1 ELSE 0 END AS es_fin_anio,
    CAST(year(mes) * 100 + month(mes) AS INTEGER) AS mes_int,
    strftime(mes, '%Y%m') AS mes_str
  FROM rowf)"""

_W = "OVER (PARTITION BY identificacion ORDER BY mes)"
_LAGS = ", ".join(
    f"CAST(lag({c}, {k}) {_W} AS DOUBLE) AS {c}_lag{k}" for c in ["pago", "saldo_capital", "dias_mora"] for k in (1, 2, 3)
)
HISTORY_CTE = f"""
hist1 AS (
  SELECT *, {_LAGS},
    CAST(lag(contacto_total, 1) {_W} AS DOUBLE) AS contacto_total_lag1,
    avg(saldo_capital) OVER (PARTITION BY identificacion ORDER BY mes ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS saldo_avg_3m,
    avg(dias_mora) OVER (PARTITION BY identificacion ORDER BY mes ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS mora_avg_3m,
    CAST(coalesce(sum(pago) OVER (PARTITION BY identificacion ORDER BY mes
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS total_pagos_historicos,
    CAST(saldo_capital - lag(saldo_capital, 1) {_W} AS DOUBLE) AS cambio_saldo,
    CAST(dias_mora - lag(dias_mora, 1) {_W} AS BIGINT) AS cambio_mora,
    CAST(row_number() {_W} AS INTEGER) AS meses_en_cartera,
    coalesce(lag(pago, 1) {_W}, 0) AS prev_pago
  FROM rowf2),
hist AS (
  SELECT * EXCLUDE (prev_pago),
    CASE WHEN cambio_mora < 0 THEN 1 ELSE 0 END AS mejora_mora,
    CASE WHEN meses_en_cartera = 1 THEN 1 ELSE 0 END AS es_cliente_nuevo,
    CAST(total_pagos_historicos AS DOUBLE) / (CAST(meses_en_cartera AS DOUBLE) - 1.0 + 0.001) AS ratio_pagos_exitosos,
    CAST(meses_en_cartera - coalesce(max(CASE WHEN prev_pago <> 0 THEN meses_en_cartera END)
         OVER (PARTITION BY identificacion ORDER BY mes ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
         AS INTEGER) AS meses_sin_pagar_consecutivos
  FROM hist1)"""

_LAG_COLS = [f"{c}_lag{k}" for c in ["pago", "saldo_capital", "dias_mora"] for k in (1, 2, 3)] + ["contacto_total_lag1"]
_FILLED = _LAG_COLS + ["saldo_avg_3m", "mora_avg_3m"]

FEATURE_COLUMNS = [
    "identificacion", "mes", "tipo_documento", "genero", "rango_edad_probable", "departamento",
    "banco", "saldo_capital", "dias_mora", "meses_desde_ultimo_pago", "pago_mes_anterior",
    "sin_pago_previo", "contacto_mes_actual", "contacto_mes_anterior", "contacto_ultimos_6meses",
    "duracion_llamadas_ultimos_6meses", "pago", "fecha_carga", "antiguedad_deuda_dias",
    "sin_historial_pago", "sin_antiguedad_conocida", "ratio_mora_saldo", "contacto_total",
    "pago_reciente", "saldo_x_mora", "saldo_capital_rango", "dias_mora_categoria",
    "antiguedad_deuda_rango", *_LAG_COLS, "saldo_avg_3m", "mora_avg_3m",
    "total_pagos_historicos", "cambio_saldo", "cambio_mora", "mejora_mora", "meses_en_cartera",
    "es_cliente_nuevo", "ratio_pagos_exitosos", "meses_sin_pagar_consecutivos", "mes_numero",
    "trimestre", "es_mes_alto", "es_fin_anio", "mes_int", "mes_str",
]
FEATURES_CTE = f"""
features AS (
  SELECT {', '.join(f'coalesce({c}, 0.0) AS {c}' if c in _FILLED else c for c in FEATURE_COLUMNS)}
  FROM hist)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_PANEL = _with(CURATED_CTE)
_ROWS = _with(CURATED_CTE, ROW_FEATURES_CTE)
_HIST = _with(CURATED_CTE, ROW_FEATURES_CTE, HISTORY_CTE)
_FEAT = _with(CURATED_CTE, ROW_FEATURES_CTE, HISTORY_CTE, FEATURES_CTE)


def _keyed(prefix: str, source: str, cols: list[str]) -> str:
    return f"{prefix}\nSELECT identificacion, mes, {', '.join(cols)} FROM {source}"


_SPLIT = "CASE WHEN mes_int <= 202509 THEN 'train' WHEN mes_int <= 202510 THEN 'validation' ELSE 'test' END"

# --- scores -------------------------------------------------------------------------

_DISTINCT_SCORES = "distinct_scores AS (SELECT DISTINCT * FROM predicciones)"
_LABELED = (
    _DISTINCT_SCORES + ", labeled AS (SELECT * FROM distinct_scores "
    "WHERE pago IS NOT NULL AND probabilidad_pago IS NOT NULL)"
)


def _auc_sql(groups: str) -> str:
    return f"""
counts AS (
  SELECT {groups}, probabilidad_pago AS s, count(*) FILTER (WHERE pago = 1) AS pos,
         count(*) FILTER (WHERE pago = 0) AS neg
  FROM labeled GROUP BY {groups}, probabilidad_pago),
prefix AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY {groups} ORDER BY s
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM counts),
auc AS (
  SELECT {groups}, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0
      THEN CAST(sum(pos * (neg_below + neg / 2.0)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE))
    END AS auc
  FROM prefix GROUP BY {groups})"""


_CUT = (
    "cut AS (SELECT modelo, count(*) AS n, quantile_cont(probabilidad_pago, 0.9) AS cutoff "
    "FROM labeled GROUP BY modelo), decided AS (SELECT l.*, c.cutoff, "
    "CASE WHEN l.probabilidad_pago >= c.cutoff THEN 1 ELSE 0 END AS predicted "
    "FROM labeled l JOIN cut c USING (modelo)), cm AS (SELECT modelo, count(*) AS n, "
    "count(*) FILTER (WHERE pago = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE pago = 0 AND predicted = 1) AS fp, "
    "count(*) FILTER (WHERE pago = 1 AND predicted = 0) AS fn, count(*) FILTER (WHERE pago = 0 AND predicted = 0) AS tn "
    "FROM decided GROUP BY modelo)"
)


def _div(a: str, b: str) -> str:
    return f"coalesce(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0), 0.0)"


_METRICS = (
    f"metrics AS (SELECT *, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall, "
    f"{_div('tp + tn', 'n')} AS accuracy FROM cm), metrics2 AS (SELECT *, "
    f"{_div('2.0 * precision * recall', 'precision + recall')} AS f1 FROM metrics)"
)

_GRID = ", ".join(f"(CAST(0.1 AS DOUBLE) + CAST(0.05 AS DOUBLE) * {i})" for i in range(16))


def _long_text(cols: list[str], extra: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value{extra} FROM cartera_mes" for c in cols
    )


def _long_num(cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({_nan(c)} AS DOUBLE) AS value FROM cartera_mes" for c in cols
    )


_CORR_COLS = [c for c in _NUMERIC if c != "identificacion"]


def _r(a: str, b: str) -> str:
    x, y = _nan(a), _nan(b)
    return (
        f"CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 THEN "
        f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )


REFERENCE_SQL: dict[str, str] = {
    "ingest_panel": f"{_PANEL}\nSELECT * FROM curated",
    "ingest_quarantine": (
        f"SELECT * FROM (SELECT *, CASE WHEN {_MONTH.format(c='mes')} IS NULL THEN 'bad_month' "
        "WHEN identificacion = 9999999999 THEN 'placeholder_id' END AS reason FROM cartera_mes) "
        "WHERE reason IS NOT NULL"
    ),
    "parse_month": (
        f"SELECT mes AS mes_raw, {_MONTH.format(c='mes')} AS mes, count(*) AS n_rows FROM cartera_mes GROUP BY mes"
    ),
    "normalize_gender": (
        f"SELECT genero AS genero_raw, {GENDER.format(c='genero')} AS genero, count(*) AS n_rows "
        "FROM cartera_mes GROUP BY genero"
    ),
    "debt_age_days": (
        f"SELECT a AS antiguedad_deuda_raw, d AS antiguedad_deuda_fecha, "
        f"CAST(CASE WHEN date_diff('day', d, {_AS_OF}) < 0 THEN 0 ELSE date_diff('day', d, {_AS_OF}) END AS INTEGER) "
        f"AS antiguedad_deuda_dias FROM (SELECT a, {_DEBT_DATE.format(c='a')} AS d FROM "
        "(SELECT DISTINCT antiguedad_deuda AS a FROM cartera_mes))"
    ),
    "order_panel": (
        f"{_PANEL}\nSELECT identificacion, mes, row_number() OVER (ORDER BY identificacion, mes NULLS LAST) AS orden "
        "FROM curated"
    ),
    "fill_categories": _keyed(
        _PANEL, "curated",
        [f"coalesce({c}, 'sin_info') AS {c}" for c in ["tipo_documento", "rango_edad_probable", "departamento", "banco"]],
    ),
    "missing_flags": _keyed(_ROWS, "rowf2", ["sin_historial_pago", "sin_antiguedad_conocida"]),
    "fill_sentinel": _keyed(_ROWS, "rowf2", ["meses_desde_ultimo_pago"]),
    "cast_flags": _keyed(
        _PANEL, "curated",
        [f"TRY_CAST({c} AS TINYINT) AS {c}" for c in [
            "pago_mes_anterior", "sin_pago_previo", "contacto_mes_actual", "contacto_mes_anterior",
            "contacto_ultimos_6meses", "pago"]],
    ),
    "smoothed_ratio": _keyed(_ROWS, "rowf2", ["ratio_mora_saldo"]),
    "contact_total": _keyed(_ROWS, "rowf2", ["contacto_total"]),
    "recent_payment": _keyed(_ROWS, "rowf2", ["pago_reciente"]),
    "balance_x_arrears": _keyed(_ROWS, "rowf2", ["saldo_x_mora"]),
    "bin_balance": _keyed(_ROWS, "rowf2", ["saldo_capital_rango"]),
    "bin_arrears": _keyed(_ROWS, "rowf2", ["dias_mora_categoria"]),
    "bin_debt_age": _keyed(_ROWS, "rowf2", ["antiguedad_deuda_rango"]),
    "calendar_parts": _keyed(_ROWS, "rowf2", ["mes_numero", "trimestre"]),
    "season_flags": _keyed(_ROWS, "rowf2", ["es_mes_alto", "es_fin_anio"]),
    "period_key": _keyed(_ROWS, "rowf2", ["mes_int", "mes_str"]),
    "history_lags": _keyed(_HIST, "hist", _LAG_COLS),
    "trailing_means": _keyed(_HIST, "hist", ["saldo_avg_3m", "mora_avg_3m"]),
    "prior_payments": _keyed(_HIST, "hist", ["total_pagos_historicos"]),
    "arrears_deltas": _keyed(_HIST, "hist", ["cambio_saldo", "cambio_mora", "mejora_mora"]),
    "tenure": _keyed(_HIST, "hist", ["meses_en_cartera", "es_cliente_nuevo"]),
    "prior_success_ratio": _keyed(_HIST, "hist", ["ratio_pagos_exitosos"]),
    "nonpayment_streak": _keyed(_HIST, "hist", ["meses_sin_pagar_consecutivos"]),
    "fill_history": _keyed(_FEAT, "features", _FILLED),
    "build_features": f"{_FEAT}\nSELECT * FROM features",
    "temporal_split": _keyed(_ROWS, "rowf2", [f"{_SPLIT} AS split"]),
    "split_summary": (
        f"{_ROWS}\nSELECT {_SPLIT} AS split, count(*) AS rows, CAST(sum(pago) AS BIGINT) AS payers, "
        "CAST(sum(pago) AS DOUBLE) / count(*) AS payment_rate FROM rowf2 GROUP BY 1"
    ),
    "streak_payment_rate": (
        f"{_HIST}\nSELECT CAST(least(meses_sin_pagar_consecutivos, 6) AS INTEGER) AS streak, count(*) AS rows, "
        "CAST(sum(pago) AS BIGINT) AS payers, CAST(sum(pago) AS DOUBLE) / count(*) AS payment_rate "
        "FROM hist WHERE mes_int > 202510 GROUP BY 1"
    ),
    "contact_effect_by_stage": (
        f"{_ROWS}\nSELECT dias_mora_categoria, contacto_mes_actual AS contactado, count(*) AS rows, "
        "CAST(sum(pago) AS BIGINT) AS payers, CAST(sum(pago) AS DOUBLE) / count(*) AS payment_rate "
        "FROM rowf2 GROUP BY 1, 2"
    ),
    # profiling
    "table_shape": None,
    "null_counts": (
        "WITH c AS (" + " UNION ALL ".join(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
            + (f" OR isnan({c})" if c in _DOUBLES else "") + ") AS nulls FROM cartera_mes" for c in PANEL_COLUMNS
        ) + ")\nSELECT column_name, nulls, CAST(row_number() OVER (ORDER BY nulls DESC, column_name) AS INTEGER) AS rank FROM c"
    ),
    "duplicate_counts": (
        "WITH c AS (" + " UNION ALL ".join(
            f"SELECT '{c}' AS column_name, count(*) - (SELECT count(*) FROM (SELECT DISTINCT {c} FROM cartera_mes)) "
            "AS duplicates FROM cartera_mes" for c in PANEL_COLUMNS
        ) + ")\nSELECT column_name, CAST(duplicates AS BIGINT) AS duplicates, "
        "CAST(row_number() OVER (ORDER BY duplicates DESC, column_name) AS INTEGER) AS rank FROM c"
    ),
    "describe_numeric": (
        f"WITH l AS ({_long_num(_NUMERIC)})\nSELECT column_name, count(value) AS count, avg(value) AS mean, "
        "stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS p25, "
        "quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max FROM l GROUP BY column_name"
    ),
    "describe_categorical": (
        f"WITH l AS ({_long_text(_TEXT)}), f AS (SELECT column_name, value, count(*) AS n FROM l "
        "WHERE value IS NOT NULL GROUP BY ALL), t AS (SELECT column_name, value, n, row_number() OVER "
        "(PARTITION BY column_name ORDER BY n DESC, value) AS k FROM f)\n"
        "SELECT column_name, CAST(sum(n) AS BIGINT) AS count, count(*) AS unique, "
        "max(CASE WHEN k = 1 THEN value END) AS top, max(CASE WHEN k = 1 THEN n END) AS freq FROM t GROUP BY column_name"
    ),
    "value_counts": (
        f"WITH l AS ({_long_text(_TEXT)}), f AS (SELECT column_name, value, count(*) AS n FROM l "
        "WHERE value IS NOT NULL GROUP BY ALL), t AS (SELECT column_name, value, n, CAST(row_number() OVER "
        "(PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank FROM f)\n"
        "SELECT column_name, value, n, rank FROM t WHERE rank <= 8 OR column_name = 'genero'"
    ),
    "iqr_outliers": (
        f"WITH l AS ({_long_num(['identificacion', 'saldo_capital', 'dias_mora', 'meses_desde_ultimo_pago'])}), "
        "q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l "
        "WHERE value IS NOT NULL GROUP BY column_name), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, "
        "q3 + 1.5 * (q3 - q1) AS upper FROM q)\nSELECT f.column_name, q1, q3, lower, upper, "
        "count(*) FILTER (WHERE value < lower OR value > upper) AS outliers FROM f JOIN l USING (column_name) "
        "GROUP BY f.column_name, q1, q3, lower, upper"
    ),
    "rate_by_month": (
        f"WITH m AS (SELECT {_MONTH.format(c='mes')} AS mes, pago FROM cartera_mes)\n"
        "SELECT mes, count(*) AS rows, CAST(sum(pago) AS BIGINT) AS payers, CAST(sum(pago) AS DOUBLE) / count(*) "
        "AS payment_rate FROM m WHERE mes IS NOT NULL GROUP BY mes"
    ),
    "correlation_matrix": " UNION ALL ".join(
        f"SELECT '{a}' AS a, '{b}' AS b, {_r(a, b) if _CORR_COLS.index(a) <= _CORR_COLS.index(b) else _r(b, a)} AS r "
        "FROM cartera_mes" for a in _CORR_COLS for b in _CORR_COLS
    ),
    "target_correlation": (
        "WITH c AS (" + " UNION ALL ".join(
            f"SELECT '{c}' AS column_name, {_r(c, 'pago')} AS r FROM cartera_mes"
            for c in _CORR_COLS if c != "pago"
        ) + ")\nSELECT column_name, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, column_name) AS INTEGER) "
        "AS rank FROM c"
    ),
    "rate_by_category": (
        f"WITH l AS ({_long_text(_TEXT, ', pago')}), f AS (SELECT column_name, value, count(*) AS rows, "
        "avg(pago) AS payment_rate FROM l WHERE value IS NOT NULL GROUP BY column_name, value)\n"
        "SELECT column_name, value, rows, payment_rate, CAST(row_number() OVER (PARTITION BY column_name "
        "ORDER BY payment_rate DESC, value) AS INTEGER) AS rank FROM f"
    ),
    "preview": (
        f"{_PANEL}, o AS (SELECT identificacion, mes, saldo_capital, dias_mora, pago, "
        "CAST(row_number() OVER (ORDER BY identificacion, mes) AS INTEGER) AS h, "
        "CAST(row_number() OVER (ORDER BY identificacion DESC, mes DESC) AS INTEGER) AS t FROM curated)\n"
        "SELECT 'head' AS part, h AS position, identificacion, mes, saldo_capital, dias_mora, pago FROM o WHERE h <= 10 "
        "UNION ALL SELECT 'tail', t, identificacion, mes, saldo_capital, dias_mora, pago FROM o WHERE t <= 5"
    ),
    "data_quality_by_load": (
        f"WITH r AS (SELECT *, CAST(fecha_carga AS DATE) AS load_date, {_MONTH.format(c='mes')} AS pm FROM cartera_mes)\n"
        "SELECT load_date, count(*) AS rows, count(*) FILTER (WHERE pm IS NULL) AS bad_month, "
        "count(*) FILTER (WHERE identificacion = 9999999999) AS placeholder, "
        "count(*) FILTER (WHERE pm IS NOT NULL AND date_diff('day', last_day(pm), load_date) > 31) AS late, "
        f"count(*) - count(DISTINCT ({', '.join(PANEL_COLUMNS)})) AS repeats FROM r GROUP BY load_date"
    ),
}
REFERENCE_SQL = {k: v for k, v in REFERENCE_SQL.items() if v is not None}
