"""Relational building blocks composed by the plans: key merge, ranking, roll-up, statistics, audits."""
