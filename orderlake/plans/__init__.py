"""Layer plans: Silver cleaning, Gold marts, warehouse load, reports,
profiles and the end-to-end batch."""
