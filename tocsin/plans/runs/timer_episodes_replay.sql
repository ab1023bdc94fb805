SELECT * FROM ${own_timers}
