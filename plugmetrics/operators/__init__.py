"""Reports as DataFrame-to-DataFrame functions: load, cells, energy, tariff, quality,
ordered meter scans, analytics and join forms."""
