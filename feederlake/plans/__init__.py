"""End-to-end jobs over the stored tables: reports, dashboards, publication, sync runs, tiles and export."""
