-- uses: score_distances
FROM score_distances WHERE abs(z) > 3 + 1e-10
