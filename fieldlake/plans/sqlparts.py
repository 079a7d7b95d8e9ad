"""SQL fragments shared by the reference SQL of several plans."""


def comp_sql(actual: str, planned: str) -> str:
    """Half-up completion percentage in plain SQL, computed on integers
    (areas have four decimals) and returned as DECIMAL(38,2)."""
    a = f"CAST(abs({actual}) * 10000 AS HUGEINT)"
    p = f"CAST(abs({planned}) * 10000 AS HUGEINT)"
    sign = f"(CASE WHEN ({actual} < 0) <> ({planned} < 0) THEN -1 ELSE 1 END)"
    return (f"(CASE WHEN {planned} <> 0 THEN CAST(CAST({sign} * (({a} * 20000 + {p}) // (2 * {p})) "
            f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END)")


ORDER_STATUS_SQL = """CASE {c} WHEN 0 THEN 'Closed' WHEN 1 THEN 'Open' WHEN 2 THEN 'Pending'
 WHEN 3 THEN 'Canceled' WHEN 4 THEN 'Pending Approval' WHEN 5 THEN 'Registration In Progress' END"""

MONITORING_STATUS_SQL = """CASE WHEN {c} = 1 THEN 'Open' WHEN {c} = 0 THEN 'Closed'
 WHEN {c} = 5 THEN 'Registration in progress' END"""
