"""Reports, audits, loads and models as DataFrame plans."""
