"""DataFrame transformations for cleaning, audits, reports and models."""
