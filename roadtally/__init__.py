"""roadtally: a Spark engine for auditing a trucking fleet's distance and fuel.

Driver logs and photographed fuel receipts become trips and purchases; the
audit reconciles distance against fuel per vehicle and jurisdiction and
separates clean vehicles from those showing anomalies.
"""

__version__ = "0.1.0"
