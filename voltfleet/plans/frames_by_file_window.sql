-- Typed frames of files received from 2024-03-02 to 2024-03-31 (30 days before 2024-04-01).
SELECT * FROM @part_frames@ f WHERE file_date BETWEEN DATE '2024-03-02' AND DATE '2024-03-31'
