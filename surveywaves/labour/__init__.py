"""Questions, Gold tables and reports for the labour-market survey."""
