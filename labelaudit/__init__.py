"""labelaudit: audits product label claims ("zero", "sugar-free") against
measured nutrition and declared ingredients, as Spark DataFrame jobs."""

__version__ = "0.1.0"
