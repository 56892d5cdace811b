"""The reports, one module per business area."""
