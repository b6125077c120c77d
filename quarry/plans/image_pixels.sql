-- One row per pixel: x = column, y = row; bytes are B, G, R (and alpha) per pixel.
WITH p AS (
  SELECT image_id, width, n_channels, hex(data) AS hx, unnest(range(0, height * width)) AS p FROM images
)
SELECT image_id, CAST(p % width AS INTEGER) AS x, CAST(p // width AS INTEGER) AS y,
       CAST(('0x' || substr(hx, 2 * (p * n_channels + 2) + 1, 2)) AS INTEGER) AS r,
       CAST(('0x' || substr(hx, 2 * (p * n_channels + 1) + 1, 2)) AS INTEGER) AS g,
       CAST(('0x' || substr(hx, 2 * (p * n_channels) + 1, 2)) AS INTEGER) AS b
FROM p
