-- Five busiest matched zones per borough.
WITH valid AS (SELECT * FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0), enriched AS (SELECT v.*, z.LocationID, z.Borough, z.Zone, z.service_zone FROM valid v LEFT JOIN zones z ON v.PULocationID = z.LocationID),
c AS (SELECT Borough, Zone, COUNT(*) AS trips FROM enriched WHERE LocationID IS NOT NULL GROUP BY Borough, Zone),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY Borough ORDER BY trips DESC, Zone) AS rank FROM c)
SELECT Borough, CAST(rank AS INTEGER) AS rank, Zone, CAST(trips AS BIGINT) AS trips FROM r WHERE rank <= 5
