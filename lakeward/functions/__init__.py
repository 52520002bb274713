"""Column expressions shared by the jobs: labels, exact money and ratios, sensor bands, identities."""
