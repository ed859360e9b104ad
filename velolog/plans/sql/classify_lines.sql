WITH {lines}
SELECT source_id, seq, is_new_ride, is_info, is_system,
    CASE WHEN contains(log, 'new ride') THEN 'start'
         WHEN contains(log, 'beginning of main') THEN 'end'
         WHEN contains(log, ' [SYSTEM] data') THEN 'profile'
         WHEN contains(log, '[INFO]: Ride') THEN 'ride'
         WHEN contains(log, '[INFO]: Telemetry') THEN 'telemetry'
         ELSE 'other' END AS kind
FROM parsed
