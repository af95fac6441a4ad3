"""Medallion layers: raw tables (bronze), cleaned tables (silver), and the star schema (gold) with its views."""
