SELECT * EXCLUDE (legend) FROM ${event_loop_delay} WHERE legend = 'p99'
