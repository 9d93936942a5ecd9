-- uses: reviewed_scans
SELECT label, high_motion, verdict, count(*) AS n_scans FROM reviewed_scans GROUP BY ALL
