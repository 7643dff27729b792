-- However the samples were cut into batches, the last refresh shows the dashboard over all of them.
SELECT * FROM ${health_dashboard}
