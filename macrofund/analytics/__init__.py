"""Return, risk and market structure analytics not covered by the dashboards."""
