-- The characters that trimming removes.
SELECT {white_space} AS pad
