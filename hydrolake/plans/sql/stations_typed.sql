-- Station sheet with coordinates as doubles and reprojected to degrees (UTM 30N, GRS80).
WITH stations_parsed AS (
    SELECT station_id, name, province, type_description,
           CASE WHEN isfinite(TRY_CAST(replace(x, ',', '.') AS DOUBLE))
                THEN TRY_CAST(replace(x, ',', '.') AS DOUBLE) END AS x,
           CASE WHEN isfinite(TRY_CAST(replace(y, ',', '.') AS DOUBLE))
                THEN TRY_CAST(replace(y, ',', '.') AS DOUBLE) END AS y,
           CASE WHEN isfinite(TRY_CAST(replace(z, ',', '.') AS DOUBLE))
                THEN TRY_CAST(replace(z, ',', '.') AS DOUBLE) END AS z
    FROM station_sheet
), tm_constants AS (
    SELECT n, 6378137.0 / (1 + n) * (1 + n * n / 4 + n * n * n * n / 64) AS big_a,
           n / 2 - 2 * n * n / 3 + 37 * n * n * n / 96 AS b1,
           n * n / 48 + n * n * n / 15 AS b2,
           17 * n * n * n / 480 AS b3,
           2 * n - 2 * n * n / 3 - 2 * n * n * n AS d1,
           7 * n * n / 3 - 8 * n * n * n / 5 AS d2,
           56 * n * n * n / 15 AS d3
    FROM (SELECT (1 / 298.257222101) / (2 - 1 / 298.257222101) AS n)
), tm_step1 AS (
    SELECT s.*, c.*, s.y / (0.9996 * c.big_a) AS xi, (s.x - 500000) / (0.9996 * c.big_a) AS eta
    FROM stations_parsed s, tm_constants c
), tm_step2 AS (
    SELECT *,
           xi - b1 * sin(2 * xi) * cosh(2 * eta) - b2 * sin(4 * xi) * cosh(4 * eta)
              - b3 * sin(6 * xi) * cosh(6 * eta) AS xi_p,
           eta - b1 * cos(2 * xi) * sinh(2 * eta) - b2 * cos(4 * xi) * sinh(4 * eta)
              - b3 * cos(6 * xi) * sinh(6 * eta) AS eta_p
    FROM tm_step1
), tm_step3 AS (
    SELECT *, asin(sin(xi_p) / cosh(eta_p)) AS chi FROM tm_step2
), stations_typed AS (
    SELECT station_id, name, province, type_description, x, y, z,
           -3 + degrees(atan2(sinh(eta_p), cos(xi_p))) AS longitude,
           degrees(chi + d1 * sin(2 * chi) + d2 * sin(4 * chi) + d3 * sin(6 * chi)) AS latitude
    FROM tm_step3
)
