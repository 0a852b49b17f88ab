"""Plans: materialized tables shared by many reports, and whole report-pack jobs."""
